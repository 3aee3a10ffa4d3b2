groups AS (SELECT DISTINCT {group_keys} FROM counts),
aligned AS (
  SELECT {group_keys}, symbol,
    coalesce(sum(CASE WHEN reel = 1 THEN n END), 0) AS n1, coalesce(sum(CASE WHEN reel = 2 THEN n END), 0) AS n2,
    coalesce(sum(CASE WHEN reel = 3 THEN n END), 0) AS n3
  FROM counts GROUP BY ALL
),
totals AS (
  SELECT {group_keys}, sum(n1) AS total1, sum(n2) AS total2, sum(n3) AS total3
  FROM aligned WHERE symbol <> 'Any bars' GROUP BY ALL
),
lines AS (
  SELECT g.*, p.code, p.symbol, p.run_length AS k, p.award,
         coalesce(a.n1, 0) AS n1, coalesce(a.n2, 0) AS n2, coalesce(a.n3, 0) AS n3
  FROM groups g CROSS JOIN paytable p
  LEFT JOIN aligned a ON a.symbol = p.symbol AND {join_keys}
),
sheet AS (
  SELECT l.*, t.total1, t.total2, t.total3,
    CASE WHEN k >= 1 THEN n1 ELSE t.total1 - n1 END AS r1,
    CASE WHEN k >= 2 THEN n2 ELSE t.total2 - n2 END AS r2,
    CASE WHEN k >= 3 THEN n3 ELSE t.total3 - n3 END AS r3
  FROM lines l JOIN totals t USING ({group_keys})
),
hits AS (SELECT *, CAST(r1 AS HUGEINT) * r2 * r3 AS hits FROM sheet),
par AS (
  SELECT *, CASE WHEN symbol = 'Any bars'
         THEN coalesce(sum(CASE WHEN symbol IN ('Single bar', 'Double bars', 'Triple bars') THEN hits END)
                       OVER (PARTITION BY {group_keys}), 0)
         ELSE 0 END AS minus
  FROM hits
),
report AS (
  SELECT *, (hits - minus) * award AS payout,
         sum((hits - minus) * award) OVER (PARTITION BY {group_keys}) AS total_out,
         CAST(total1 AS HUGEINT) * total2 * total3 AS cycles
  FROM par
)
