SELECT symbol, bar_date, strftime(bar_date, '%b %-d, %Y') AS date_text,
       {{money: open}} AS open_text, {{money: high}} AS high_text, {{money: low}} AS low_text,
       {{money: close}} AS close_text,
       if(close < open, '▼ ', '▲ ') || {{money: abs(close - open)}}
           || ' (' || {{two_decimals: (close - open) / nullif(open, 0) * 100}} || '%)' AS change_text,
       CASE WHEN volume >= 1000000 THEN {{two_decimals: volume / 1e6}} || 'M'
            WHEN volume >= 1000 THEN {{two_decimals: volume / 1e3}} || 'K'
            ELSE volume::VARCHAR END AS volume_text
FROM (
    SELECT bars.*, coalesce(nullif(currency, ''), 'USD') AS currency
    FROM {{last_fetches}} AS bars LEFT JOIN {{current_profiles}} USING (symbol)
)
