WITH s AS (SELECT * FROM {flat_spins} AS f WHERE len(symbols) = 3)
SELECT DISTINCT dataset, symbols, count(*) OVER (PARTITION BY dataset, symbols) AS n, credits_wagered FROM s
