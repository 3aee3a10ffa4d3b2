WITH rc AS (SELECT dataset, symbol, reel, max(total) AS n FROM reel_counts GROUP BY ALL),
named AS (
  SELECT * FROM rc
  WHERE symbol IN ('Blank', 'Cherry', 'Single bar', 'Double bars', 'Triple bars', 'Seven', 'Jackpot')
),
counts AS (
  SELECT * FROM named
  UNION ALL
  SELECT dataset, 'Any bars', reel, sum(n) FROM named
  WHERE symbol IN ('Single bar', 'Double bars', 'Triple bars') GROUP BY dataset, reel
),
{par_from_counts}
SELECT dataset, code, s1, s2, s3, r1, r2, r3, total1, total2, total3, hits, minus,
       hits - minus AS adj_hits, award, (hits - minus) * award AS payout,
       sum((hits - minus) * award) OVER (PARTITION BY dataset) AS total_out,
       CAST(total1 AS HUGEINT) * total2 * total3 AS cycles,
       100.0 * CAST(sum((hits - minus) * award) OVER (PARTITION BY dataset) AS DOUBLE)
         / CAST(CAST(total1 AS HUGEINT) * total2 * total3 AS DOUBLE) AS rtp
FROM par
