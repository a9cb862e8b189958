SELECT * FROM {{company_profiles}} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY response_id DESC) = 1
