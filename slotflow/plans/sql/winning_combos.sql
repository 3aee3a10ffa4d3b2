WITH s AS (SELECT * FROM {flat_spins} AS f WHERE len(symbols) = 3),
c AS (SELECT dataset, symbols, count(*) AS n, bool_or(outcome = 'WIN') AS won FROM s GROUP BY ALL)
SELECT DISTINCT s.dataset, s.symbols, s.credits_won, 'WIN' AS outcome, c.n
FROM s JOIN c ON s.dataset = c.dataset AND s.symbols = c.symbols
WHERE c.won
