WITH fields AS MATERIALIZED (
    SELECT message_id, topic, doc IS NULL AS is_malformed,
           {{json_text: doc -> 'symbol'}} AS symbol,
           {{json_number: doc -> 'price'}} AS price,
           {{json_whole_number: doc -> 'volume'}} AS volume,
           CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?')
                THEN try_strptime(left(doc ->> 'timestamp', 19), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS ts,
           {{json_text: doc -> 'source'}} AS source
    FROM (SELECT *, {{json_object: msg_value}} AS doc FROM tick_messages)
), checked AS (
    SELECT *, concat_ws(',', if(symbol IS NULL, 'missing_symbol', NULL), if(price IS NULL, 'missing_price', NULL),
                        if(volume IS NULL, 'missing_volume', NULL), if(ts IS NULL, 'missing_ts', NULL),
                        if(source IS NULL, 'missing_source', NULL)) AS missing
    FROM fields
)
SELECT message_id, topic, true AS is_valid, symbol, price, volume, ts, source, NULL::VARCHAR AS reason
FROM checked WHERE missing = ''
UNION ALL
SELECT message_id, topic, false, NULL, NULL, NULL, NULL, NULL, if(is_malformed, 'malformed', missing)
FROM checked WHERE missing <> ''
