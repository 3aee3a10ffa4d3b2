WITH e AS (SELECT DISTINCT event_id, message FROM app_events WHERE app = 'reel-feed'),
t AS (SELECT event_id, string_split(regexp_replace(message, '#+$', ''), '#') AS tok FROM e)
SELECT event_id,
       map_from_entries(list_transform(range(2, len(tok) + 1), lambda i: {'k': 'results' || (i - 1), 'v': tok[i]}))
         AS results
FROM t
