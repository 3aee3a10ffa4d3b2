WITH spins AS (SELECT * FROM {distinct_three_reel} AS d),
per_reel AS (SELECT dataset, symbols[r] AS symbol, r AS reel FROM spins, range(1, 4) AS t(r)),
counts AS (
  SELECT dataset, symbol, reel, count(*) AS n FROM per_reel GROUP BY ALL
  UNION ALL
  SELECT dataset, 'Any bars', reel, count(*) FROM per_reel
  WHERE symbol IN ('Single bar', 'Double bars', 'Triple bars') GROUP BY dataset, reel
),
{par_exact_dataset}
SELECT dataset, code, CASE WHEN k >= 1 THEN symbol ELSE '-' END AS s1, CASE WHEN k >= 2 THEN symbol ELSE '-' END AS s2,
       CASE WHEN k >= 3 THEN symbol ELSE '-' END AS s3, r1, r2, r3, total1, total2, total3, hits, minus,
       hits - minus AS adj_hits, award, payout, total_out, cycles,
       100.0 * CAST(total_out AS DOUBLE) / CAST(cycles AS DOUBLE) AS rtp
FROM report
