aligned AS (
  SELECT dataset, symbol,
    max(CASE WHEN reel = 1 THEN n END) AS n1, max(CASE WHEN reel = 2 THEN n END) AS n2,
    max(CASE WHEN reel = 3 THEN n END) AS n3
  FROM counts GROUP BY dataset, symbol
),
kept AS (SELECT * FROM aligned WHERE n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL),
totals AS (SELECT dataset, sum(n1) AS total1, sum(n2) AS total2, sum(n3) AS total3 FROM kept GROUP BY dataset),
lines AS (
  SELECT k.dataset, p.code, p.symbol, p.run_length AS k, p.award, k.n1, k.n2, k.n3, t.total1, t.total2, t.total3
  FROM kept k JOIN {paytable} p ON p.symbol = k.symbol JOIN totals t ON t.dataset = k.dataset
),
sheet AS (
  SELECT *,
    CASE WHEN k >= 1 THEN n1 ELSE total1 - n1 END AS r1,
    CASE WHEN k >= 2 THEN n2 ELSE total2 - n2 END AS r2,
    CASE WHEN k >= 3 THEN n3 ELSE total3 - n3 END AS r3
  FROM lines
),
hits AS (SELECT *, CAST(r1 AS HUGEINT) * r2 * r3 AS hits FROM sheet),
par AS (
  SELECT dataset, code,
    CASE WHEN k >= 1 THEN symbol ELSE '-' END AS s1, CASE WHEN k >= 2 THEN symbol ELSE '-' END AS s2,
    CASE WHEN k >= 3 THEN symbol ELSE '-' END AS s3,
    r1, r2, r3, total1, total2, total3, hits,
    CASE WHEN symbol = 'Any bars'
         THEN coalesce(sum(CASE WHEN symbol IN ('Single bar', 'Double bars', 'Triple bars') THEN hits END)
                       OVER (PARTITION BY dataset), 0)
         ELSE 0 END AS minus,
    award
  FROM hits
)
