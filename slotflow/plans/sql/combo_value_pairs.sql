WITH s AS (SELECT * FROM {flat_spins} AS f WHERE len(symbols) = 3),
a AS (SELECT DISTINCT dataset, symbols, credits_total FROM s),
b AS (SELECT DISTINCT dataset, symbols, credits_wagered FROM s)
SELECT a.dataset, a.symbols, a.credits_total, b.credits_wagered
FROM a JOIN b ON a.dataset = b.dataset AND a.symbols = b.symbols
