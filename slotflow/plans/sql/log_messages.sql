syslog AS (SELECT line_id, string_split(line, chr(9)) AS f FROM syslog_lines),
server AS (SELECT line_id, file, string_split(line, chr(9)) AS f FROM server_lines WHERE file LIKE '%/gw.os.log%'),
messages AS (
  SELECT 'syslog' AS source, line_id AS record_id, CAST(try_cast(f[2] AS TIMESTAMPTZ) AS TIMESTAMP) AS ts, f[5] AS host,
         CASE WHEN len(f) >= 9 THEN array_to_string(f[9:], chr(9)) END AS message
  FROM syslog
  UNION ALL
  SELECT DISTINCT 'app', event_id, CAST(ts AS TIMESTAMP), host, message FROM app_events
  UNION ALL
  SELECT 'server', line_id, try_strptime(f[1], '%Y-%m-%d %H:%M:%S,%g'), string_split(file, '/')[-2], f[3] FROM server
)
