WITH documents AS (
    SELECT payload_id, symbol, {{json_list: doc -> 'data'}} AS records
    FROM (SELECT *, {{json_object: body}} AS doc FROM history_payloads)
)
SELECT payload_id, (place - 1)::INT AS record_index, symbol,
       try_strptime(record ->> 'Date', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS ts, ts::DATE AS bar_date,
       {{json_number: record -> 'Open'}} AS open, {{json_number: record -> 'High'}} AS high,
       {{json_number: record -> 'Low'}} AS low, {{json_number: record -> 'Close'}} AS close,
       {{json_whole_number: record -> 'Volume'}} AS volume,
       coalesce({{json_number: record -> 'Stock Splits'}}, 0) AS stock_splits,
       coalesce({{json_number: record -> 'Dividends'}}, 0) AS dividends
FROM (SELECT payload_id, symbol, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM documents)
WHERE ts IS NOT NULL AND regexp_full_match(record ->> 'Date', '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
