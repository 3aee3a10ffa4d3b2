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
{par_from_counts}
SELECT dataset, code, s1, s2, s3, r1, r2, r3, total1, total2, total3, hits, minus,
       hits - minus AS adj_hits, award, (hits - minus) * award AS payout
FROM par
