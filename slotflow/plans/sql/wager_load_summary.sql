WITH listed AS (
  SELECT file, dataset FROM log_manifest
  WHERE coalesce(lower(regexp_replace(skip, '^\s+|\s+$', '', 'g')), '') <> 'true'
),
files AS (SELECT dataset, count(DISTINCT file) AS files FROM listed GROUP BY dataset),
lines AS (SELECT l.dataset, count(*) AS lines FROM wager_lines w JOIN listed l ON l.file = w.file GROUP BY l.dataset),
flat AS (SELECT * FROM {flat_spins} AS f),
acc AS (
  SELECT dataset, count(*) AS accepted, count(*) FILTER (WHERE ts IS NULL) AS null_ts, min(ts) AS first_ts,
         max(ts) AS last_ts
  FROM flat GROUP BY dataset
),
dist AS (
  SELECT dataset, count(*) AS "distinct" FROM (
    SELECT DISTINCT dataset, symbols, credits_total, credits_wagered, credits_won, outcome, ts FROM flat
  ) GROUP BY dataset
)
SELECT f.dataset, f.files, coalesce(l.lines, 0) AS lines, coalesce(a.accepted, 0) AS accepted,
       coalesce(d."distinct", 0) AS "distinct", coalesce(a.null_ts, 0) AS null_ts, a.first_ts, a.last_ts
FROM files f LEFT JOIN lines l ON l.dataset = f.dataset LEFT JOIN acc a ON a.dataset = f.dataset
LEFT JOIN dist d ON d.dataset = f.dataset
