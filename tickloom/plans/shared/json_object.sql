CASE WHEN json_type(TRY_CAST(:value AS JSON)) = 'OBJECT' THEN TRY_CAST(:value AS JSON) END
