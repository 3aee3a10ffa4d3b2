WITH e AS (
  SELECT DISTINCT event_id, app, host, ts, exception_class FROM app_events
  WHERE upper(regexp_replace(level, '^\s+|\s+$', '', 'g')) IN ('ERROR', 'FATAL')
),
opened AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY app ORDER BY ts) > INTERVAL 2 HOUR, true) AS opens FROM e
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY app ORDER BY ts RANGE UNBOUNDED PRECEDING) AS incident FROM opened
)
SELECT app, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS errors, count(DISTINCT host) AS hosts,
       coalesce(list_sort(list(DISTINCT exception_class) FILTER (WHERE exception_class IS NOT NULL)), []) AS exception_classes
FROM numbered GROUP BY app, incident
