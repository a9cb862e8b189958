CASE WHEN regexp_full_match(:value ->> '$', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     THEN TRY_CAST(:value ->> '$' AS DECIMAL(38, 20)) END
