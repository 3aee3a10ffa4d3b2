WITH s AS (SELECT * FROM {flat_spins} AS f WHERE len(symbols) = 3)
SELECT dataset, symbols, credits_won, max(n) AS n FROM (
  SELECT dataset, symbols, credits_won, count(*) OVER (PARTITION BY dataset, symbols) AS n FROM s
) GROUP BY ALL
