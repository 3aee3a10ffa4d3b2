WITH e AS (SELECT DISTINCT * FROM app_events WHERE exception_class IS NOT NULL OR stack_trace IS NOT NULL),
framed AS (
  SELECT *, coalesce(list_transform(
           list_filter(string_split(stack_trace, chr(10)), lambda x: ltrim(x, ' ' || chr(9)) LIKE 'at %'),
           lambda x: regexp_replace(ltrim(x, ' ' || chr(9)), '\r$', '')), []) AS frames
  FROM e
)
SELECT app, exception_class, frames, count(*) AS events, count(DISTINCT host) AS hosts, min(ts) AS first_ts, max(ts) AS last_ts,
       min(struct_pack(ts := ts, id := event_id)).id AS example_id
FROM framed GROUP BY ALL
