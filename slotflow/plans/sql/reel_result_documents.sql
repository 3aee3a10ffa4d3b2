WITH server AS (
  SELECT line_id, string_split(line, chr(9))[1] AS time, string_split(line, chr(9))[3] AS message
  FROM server_lines WHERE file LIKE '%/gw.os.log%' AND len(string_split(line, chr(9))) >= 3
),
payloads AS (
  SELECT line_id, time, CASE WHEN instr(message, ': ') > 0 AND instr(substr(message, instr(message, ': ') + 3), '''') > 0
    THEN substr(substr(message, instr(message, ': ') + 3), 1, instr(substr(message, instr(message, ': ') + 3), '''') - 1) END AS payload
  FROM server WHERE message LIKE '%reels%' AND length(message) > 53
),
feed AS (
  SELECT DISTINCT event_id, CAST(ts AS TIMESTAMP) AS ts, app, string_split(regexp_replace(message, '#+$', ''), '#')[2:] AS symbols
  FROM app_events WHERE app = 'reel-feed'
),
results AS (
  SELECT 'wager' AS source, line_id AS record_id, CAST(ts AS TIMESTAMP) AS dt, symbols, 'slot-engine' AS application_name FROM {flat_spins} AS f
  UNION ALL
  SELECT 'server', line_id, try_strptime(time, '%Y-%m-%d %H:%M:%S,%g'), json_extract_string(payload, '$.reels[*].symbol'), 'slot-engine'
  FROM payloads WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload, '$.reels') = 'ARRAY'
  UNION ALL
  SELECT 'feed', event_id, ts, symbols, app FROM feed
)
SELECT source, record_id, dt, symbols[1] AS reel0, symbols[2] AS reel1, symbols[3] AS reel2, symbols[4] AS reel3, symbols[5] AS reel4,
       application_name, CASE WHEN dt IS NULL THEN ['dt'] ELSE [] END AS errors
FROM results
