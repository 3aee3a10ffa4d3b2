WITH {log_messages}
SELECT source, regexp_replace(message, '[0-9]+', '<n>', 'g') AS pattern, count(*) AS records, count(DISTINCT host) AS hosts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM messages WHERE message IS NOT NULL GROUP BY ALL
