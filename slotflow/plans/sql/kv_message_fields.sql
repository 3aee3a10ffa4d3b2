WITH e AS (
  SELECT DISTINCT event_id, message FROM app_events WHERE message LIKE '%#%'
),
t AS (
  SELECT event_id, string_split(regexp_replace(message, '#+$', ''), '#') AS tok FROM e
),
pairs AS (
  SELECT event_id, tok[2 * i + 1] AS key, tok[2 * i + 2] AS value, i
  FROM (SELECT event_id, tok, unnest(range(0, len(tok) // 2)) AS i FROM t)
)
SELECT event_id, key, value FROM pairs
QUALIFY row_number() OVER (PARTITION BY event_id, key ORDER BY i DESC) = 1
