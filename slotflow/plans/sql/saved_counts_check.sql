WITH rc AS (SELECT dataset, symbol, reel, max(total) AS n FROM reel_counts GROUP BY ALL),
grid AS (SELECT DISTINCT dataset, CAST(r AS INTEGER) AS reel FROM rc, range(1, 4) AS t(r)),
agg AS (
  SELECT dataset, reel,
    count(DISTINCT CASE WHEN symbol IN ('Blank', 'Cherry', 'Single bar', 'Double bars', 'Triple bars', 'Seven', 'Jackpot')
                        THEN symbol END) AS present,
    max(CASE WHEN symbol = 'Any bars' THEN n END) AS any_bars_stored,
    sum(CASE WHEN symbol IN ('Single bar', 'Double bars', 'Triple bars') THEN n END) AS any_bars_sum
  FROM rc GROUP BY dataset, reel
)
SELECT g.dataset, g.reel, CAST(7 - coalesce(a.present, 0) AS INTEGER) AS missing,
       a.any_bars_stored, CAST(a.any_bars_sum AS BIGINT) AS any_bars_sum,
       CASE WHEN a.any_bars_stored IS NOT NULL AND a.any_bars_sum IS NOT NULL THEN a.any_bars_stored <> a.any_bars_sum
            ELSE (a.any_bars_stored IS NULL) <> (a.any_bars_sum IS NULL) END AS mismatch
FROM grid g LEFT JOIN agg a ON a.dataset = g.dataset AND a.reel = g.reel
