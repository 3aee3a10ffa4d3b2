WITH e AS (
  SELECT DISTINCT * FROM app_events
  WHERE upper(regexp_replace(level, '^\s+|\s+$', '', 'g')) IN ('INFO', 'WARN', 'ERROR', 'FATAL')
),
t AS (SELECT event_id, string_split(regexp_replace(message, '#+$', ''), '#') AS tok FROM e WHERE message LIKE '%#%'),
pairs AS (
  SELECT event_id, tok[2 * i + 1] AS key, tok[2 * i + 2] AS value, i
  FROM (SELECT event_id, tok, unnest(range(0, len(tok) // 2)) AS i FROM t)
),
last AS (
  SELECT event_id, key, value FROM pairs
  QUALIFY row_number() OVER (PARTITION BY event_id, key ORDER BY i DESC) = 1
),
maps AS (
  SELECT t.event_id, coalesce(map_from_entries(list({'k': l.key, 'v': l.value}) FILTER (WHERE l.key IS NOT NULL)),
                              MAP {}) AS fields
  FROM t LEFT JOIN last l ON l.event_id = t.event_id GROUP BY t.event_id
)
SELECT e.event_id, e.host AS host_name, e.app AS application_name, e.ts AS timestamp, e.logger,
       upper(regexp_replace(e.level, '^\s+|\s+$', '', 'g')) AS level, CAST(floor(epoch_us(e.ts) / 1000) AS BIGINT) AS my_time_es, e.message,
       m.fields, e.exception_class AS class_name, e.stack_trace
FROM e LEFT JOIN maps m ON m.event_id = e.event_id
