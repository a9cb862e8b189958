SELECT symbol, period, count(*) AS bar_count, product(close * split / previous_close) AS price_growth,
       product((close + coalesce({{positive: dividends}}, 0)) * split / previous_close) AS total_growth
FROM {{traded_bars}}, {{periods}}
WHERE period IN ('1mo', '3mo', '6mo', '1y', '5y') AND previous_close IS NOT NULL
  AND bar_date > DATE '2024-03-29' - to_months(months) AND bar_date <= DATE '2024-03-29'
GROUP BY ALL
