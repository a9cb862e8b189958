SELECT concat_ws(':', 'history.all', payload_id, record_index) AS id, symbol, bar_date, open, high, low, close, volume,
       stock_splits, dividends, ts, bar_interval, payload_id AS origin_id, record_index AS origin_index
FROM {{history_load_job}}
JOIN (SELECT payload_id, coalesce({{json_text: doc -> 'interval'}}, '1d') AS bar_interval
      FROM (SELECT *, {{json_object: body}} AS doc FROM history_payloads)) USING (payload_id)
WHERE is_appended
