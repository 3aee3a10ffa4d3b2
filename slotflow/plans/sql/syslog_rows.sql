WITH s AS (SELECT line_id, archive, string_split(line, chr(9)) AS f FROM syslog_lines)
SELECT line_id, archive,
  CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
  f[2] AS generated_at, f[3] AS received_at, f[4] AS source_id, f[5] AS source_name, f[6] AS source_ip,
  f[7] AS facility_name, f[8] AS severity_name,
  CASE WHEN len(f) >= 9 THEN array_to_string(f[9:], chr(9)) END AS message
FROM s
