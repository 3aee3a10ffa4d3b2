SELECT count(*) AS n FROM wager_lines w
JOIN log_manifest m ON w.file = m.file
WHERE coalesce(lower(regexp_replace(m.skip, '^\s+|\s+$', '', 'g')), '') <> 'true'
  AND w.line_id NOT IN (SELECT line_id FROM {flat_spins} AS f)
