WITH f AS (
  SELECT row_id, string_split(line, ',') AS raw,
         list_transform(string_split(line, ','), lambda x: nullif(x, '')) AS f
  FROM like_rows
),
wide AS (
  SELECT DISTINCT row_id, f, item
  FROM (SELECT row_id, f, unnest(f[2:]) AS item FROM f WHERE len(raw) >= 3 AND strlen(raw[3]) > 1)
),
pairs AS (
  SELECT f[1] AS uid, f[2] AS item FROM f
  UNION ALL
  SELECT f[1] AS uid, item FROM wide
)
SELECT item, count(uid) AS n FROM pairs WHERE item IS NOT NULL GROUP BY item ORDER BY n DESC, item
