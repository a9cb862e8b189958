CASE WHEN {{json_decimal: :value}} IS NOT NULL THEN TRY_CAST(:value ->> '$' AS DOUBLE) END
