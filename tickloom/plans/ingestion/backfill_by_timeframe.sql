SELECT * FROM {{daily_series_ticks}} UNION ALL SELECT * EXCLUDE (entry_index) FROM {{chart_ticks}}
