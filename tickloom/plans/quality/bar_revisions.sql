WITH fetches AS (
    SELECT bar_id, symbol, bar_date, {{utc: fetched_at}} AS fetched_at, {{finite: open}} AS open,
           {{finite: high}} AS high, {{finite: low}} AS low, {{finite: close}} AS close, volume,
           lag(bar_id) OVER (PARTITION BY symbol, bar_date ORDER BY bar_id) AS previous_bar_id
    FROM daily_bars
)
SELECT later.bar_id, later.symbol, later.bar_date, later.fetched_at, later.previous_bar_id,
       concat_ws(',', if(later.open IS DISTINCT FROM earlier.open, 'open', NULL),
                 if(later.high IS DISTINCT FROM earlier.high, 'high', NULL),
                 if(later.low IS DISTINCT FROM earlier.low, 'low', NULL),
                 if(later.close IS DISTINCT FROM earlier.close, 'close', NULL),
                 if(later.volume IS DISTINCT FROM earlier.volume, 'volume', NULL)) AS changed_fields,
       earlier.close AS old_close, later.close AS new_close
FROM fetches AS later JOIN fetches AS earlier ON earlier.bar_id = later.previous_bar_id
WHERE changed_fields <> ''
