(
  WITH listed AS (
    SELECT file, dataset, time_format FROM log_manifest
    WHERE coalesce(lower(regexp_replace(skip, '^\s+|\s+$', '', 'g')), '') <> 'true'
  ),
  picked AS (
    SELECT w.line_id, w.file, w.line, l.dataset, l.time_format
    FROM wager_lines w JOIN listed l ON w.file = l.file
  ),
  obj AS (
    SELECT *,
      CASE
        WHEN ltrim(line) NOT LIKE '{%' THEN NULL
        WHEN line LIKE '%}}' AND json_valid(left(line, length(line) - 1)) THEN left(line, length(line) - 1)
        WHEN json_valid(line) THEN line
      END AS js
    FROM picked
  ),
  fields AS (
    SELECT line_id, file, dataset, time_format, js,
      json_extract_string(js, '$.reels[*].symbol') AS symbols,
      json_type(js, '$.reels') AS reels_type,
      json_array_length(js, '$.reels') AS reels_len,
      CASE WHEN json_type(js, '$.creditsTotal') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(json_extract_string(js, '$.creditsTotal') AS INTEGER) END AS credits_total,
      CASE WHEN json_type(js, '$.creditsWagered') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(json_extract_string(js, '$.creditsWagered') AS INTEGER) END AS credits_wagered,
      CASE WHEN json_type(js, '$.creditsWon') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(json_extract_string(js, '$.creditsWon') AS INTEGER) END AS credits_won,
      json_extract_string(js, '$.wagerOutcome') AS outcome,
      json_extract_string(js, '$.time') AS t
    FROM obj
  ),
  timed AS (
    SELECT *,
      CASE
        WHEN time_format = 'MM/dd/yyyy HH:mm'
             AND regexp_full_match(t, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})')
        THEN try_cast(
          regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+)', 3) || '-' ||
          lpad(regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+)', 1), 2, '0') || '-' ||
          lpad(regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+)', 2), 2, '0') || ' ' ||
          lpad(regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+)', 4), 2, '0') || ':' ||
          regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+)', 5) || ':00' AS TIMESTAMP)
        WHEN time_format = 'MM/dd/yyyy HH:mm:ss.SSS'
             AND regexp_full_match(t, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\.(\d{3})')
        THEN try_cast(
          regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+):(\d+)\.(\d+)', 3) || '-' ||
          lpad(regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+):(\d+)\.(\d+)', 1), 2, '0') || '-' ||
          lpad(regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+):(\d+)\.(\d+)', 2), 2, '0') || ' ' ||
          lpad(regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+):(\d+)\.(\d+)', 4), 2, '0') || ':' ||
          regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+):(\d+)\.(\d+)', 5) || ':' ||
          regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+):(\d+)\.(\d+)', 6) || '.' ||
          regexp_extract(t, '^(\d+)/(\d+)/(\d+) (\d+):(\d+):(\d+)\.(\d+)', 7) AS TIMESTAMP)
      END AS ts
    FROM fields
  )
  SELECT line_id, dataset, file, symbols, credits_total, credits_wagered, credits_won, outcome, ts
  FROM timed
  WHERE js IS NOT NULL AND reels_type = 'ARRAY' AND reels_len > 0
    AND NOT list_contains(list_transform(symbols, lambda s: s IS NULL), true)
    AND credits_total IS NOT NULL AND credits_wagered IS NOT NULL AND credits_won IS NOT NULL
)
