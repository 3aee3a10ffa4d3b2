WITH m AS (
  SELECT line_id, string_split(line, chr(9))[3] AS message
  FROM server_lines WHERE file LIKE '%/gw.os.log%' AND len(string_split(line, chr(9))) >= 3
)
SELECT line_id, 'short' AS branch, message FROM m WHERE message LIKE '%reels%' AND length(message) < 53
UNION ALL
SELECT line_id, 'long' AS branch, message FROM m WHERE message LIKE '%reels%' AND length(message) > 53
