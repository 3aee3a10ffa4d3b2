WITH f AS (
  SELECT row_id, list_transform(string_split(line, ','), lambda x: nullif(x, '')) AS f FROM like_rows
),
pairs AS (
  SELECT DISTINCT row_id, f[1] AS uid, item
  FROM (SELECT row_id, f, unnest(f[2:]) AS item FROM f)
  WHERE item IS NOT NULL
)
SELECT item, count(uid) AS n FROM pairs GROUP BY item HAVING count(uid) >= 50 ORDER BY n DESC, item
