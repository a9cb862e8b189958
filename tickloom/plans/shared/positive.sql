CASE WHEN isfinite(:value) AND :value > 0 THEN :value END
