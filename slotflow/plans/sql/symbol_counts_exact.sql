WITH spins AS (SELECT * FROM {distinct_three_reel} AS d),
per_reel AS (SELECT dataset, symbols[r] AS symbol, CAST(r AS INTEGER) AS reel FROM spins, range(1, 4) AS t(r)),
seen AS (SELECT DISTINCT dataset, symbol FROM per_reel UNION SELECT DISTINCT dataset, 'Any bars' FROM per_reel),
grid AS (SELECT dataset, symbol, CAST(r AS INTEGER) AS reel FROM seen, range(1, 4) AS t(r)),
counts AS (
  SELECT dataset, symbol, reel, count(*) AS n FROM per_reel GROUP BY ALL
  UNION ALL
  SELECT dataset, 'Any bars', reel, count(*) FROM per_reel
  WHERE symbol IN ('Single bar', 'Double bars', 'Triple bars') GROUP BY dataset, reel
)
SELECT g.dataset, g.symbol, g.reel, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON c.dataset = g.dataset AND c.symbol = g.symbol AND c.reel = g.reel
