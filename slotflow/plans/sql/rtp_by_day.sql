WITH spins AS (SELECT *, CAST(ts AS DATE) AS day FROM {distinct_three_reel} AS d WHERE ts IS NOT NULL),
per_reel AS (SELECT dataset, day, symbols[r] AS symbol, r AS reel FROM spins, range(1, 4) AS t(r)),
counts AS (
  SELECT dataset, day, symbol, reel, count(*) AS n FROM per_reel GROUP BY ALL
  UNION ALL
  SELECT dataset, day, 'Any bars', reel, count(*) FROM per_reel
  WHERE symbol IN ('Single bar', 'Double bars', 'Triple bars') GROUP BY dataset, day, reel
),
{par_exact_dataset_day}
SELECT DISTINCT dataset, day, total1 AS spins, total_out, cycles,
       100.0 * CAST(total_out AS DOUBLE) / CAST(cycles AS DOUBLE) AS rtp
FROM report
