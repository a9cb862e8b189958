SELECT * FROM {{global_quote_ticks}} UNION ALL SELECT * FROM {{quote_batch_ticks}}
