WITH RECURSIVE pairs AS MATERIALIZED {{correlated_pairs}},
links(symbol, neighbour) AS (SELECT symbol_a, symbol_b FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs),
reachable(origin, symbol) AS (
    SELECT symbol, symbol FROM {{last_year_returns}}
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (symbol)
)
SELECT origin AS symbol, min(symbol) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY origin
