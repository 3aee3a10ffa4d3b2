WITH s AS (SELECT * FROM {flat_spins} AS f WHERE len(symbols) = 3)
SELECT DISTINCT dataset, symbols, 'credits_total' AS field, CAST(credits_total AS VARCHAR) AS value FROM s
UNION
SELECT DISTINCT dataset, symbols, 'credits_wagered', CAST(credits_wagered AS VARCHAR) FROM s
UNION
SELECT DISTINCT dataset, symbols, 'credits_won', CAST(credits_won AS VARCHAR) FROM s
UNION
SELECT DISTINCT dataset, symbols, 'ts', strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') FROM s
