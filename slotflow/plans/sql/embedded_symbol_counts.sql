WITH m AS (
  SELECT line_id, string_split(line, chr(9))[3] AS message
  FROM server_lines WHERE file LIKE '%/gw.os.log%' AND len(string_split(line, chr(9))) >= 3
),
k AS (
  SELECT line_id, message, instr(message, ': ') AS colon FROM m
  WHERE message LIKE '%reels%' AND length(message) > 53
),
p AS (
  SELECT line_id, CASE WHEN colon > 0 AND instr(substr(message, colon + 3), '''') > 0
                       THEN substr(substr(message, colon + 3), 1, instr(substr(message, colon + 3), '''') - 1) END AS payload
  FROM k
),
r AS (
  SELECT line_id, json_extract_string(payload, '$.reels[*].symbol') AS symbols FROM p
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload, '$.reels') = 'ARRAY'
)
SELECT CAST(i AS INTEGER) AS reel, symbols[i] AS symbol, count(*) AS n
FROM (SELECT line_id, symbols, unnest(range(1, len(symbols) + 1)) AS i FROM r)
GROUP BY ALL
