SELECT * EXCLUDE (currency), {{two_decimals: price}} || ' ' || currency AS price_text,
       CASE WHEN change >= 0 THEN 'positive' WHEN change < 0 THEN 'negative' END AS direction,
       if(change < 0, '▼ ', '▲ ') || {{two_decimals: change}}
           || ' (' || {{two_decimals: change_percent}} || '%)' AS change_text
FROM {{latest_quotes}}
