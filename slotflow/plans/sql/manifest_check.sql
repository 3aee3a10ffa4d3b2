WITH m AS (
  SELECT file, dataset, coalesce(lower(regexp_replace(skip, '^\s+|\s+$', '', 'g')), '') = 'true' AS skip
  FROM log_manifest
),
lines AS (SELECT file, count(*) AS lines FROM wager_lines GROUP BY file),
acc AS (SELECT file, count(*) AS accepted FROM {flat_spins} AS f GROUP BY file),
files AS (SELECT file FROM m UNION SELECT file FROM lines)
SELECT f.file, m.file IS NOT NULL AS listed, m.dataset, m.skip, coalesce(l.lines, 0) AS lines,
       CASE WHEN m.file IS NOT NULL AND NOT m.skip THEN coalesce(a.accepted, 0) END AS accepted,
       CASE WHEN m.file IS NOT NULL AND NOT m.skip THEN coalesce(l.lines, 0) - coalesce(a.accepted, 0) END AS rejected
FROM files f LEFT JOIN m ON m.file = f.file LEFT JOIN lines l ON l.file = f.file LEFT JOIN acc a ON a.file = f.file
