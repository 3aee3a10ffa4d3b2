WITH spins AS (SELECT * FROM {distinct_three_reel} AS d),
per_reel AS (SELECT dataset, symbols[r] AS symbol, r AS reel FROM spins, range(1, 4) AS t(r)),
named AS (
  SELECT dataset, symbol, reel, count(*) AS n FROM per_reel
  WHERE symbol IN ('Blank', 'Cherry', 'Single bar', 'Double bars', 'Triple bars', 'Seven', 'Jackpot')
  GROUP BY ALL
),
counts AS (
  SELECT * FROM named
  UNION ALL
  SELECT dataset, 'Any bars', reel, sum(n) FROM named
  WHERE symbol IN ('Single bar', 'Double bars', 'Triple bars') GROUP BY dataset, reel
),
kept AS (SELECT dataset, symbol FROM counts GROUP BY dataset, symbol HAVING count(DISTINCT reel) = 3),
compat AS (
  SELECT c.dataset, c.reel, sum(c.n) AS t FROM counts c JOIN kept k ON k.dataset = c.dataset AND k.symbol = c.symbol
  GROUP BY c.dataset, c.reel
),
exact AS (SELECT dataset, count(*) AS spins FROM spins GROUP BY dataset)
SELECT e.dataset, CAST(r AS INTEGER) AS reel, CAST(c.t AS BIGINT) AS total_compat, e.spins AS total_exact
FROM exact e CROSS JOIN range(1, 4) AS t(r) LEFT JOIN compat c ON c.dataset = e.dataset AND c.reel = r
