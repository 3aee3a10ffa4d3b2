WITH f AS (
  SELECT row_id, string_split(line, ',') AS raw,
         list_transform(string_split(line, ','), lambda x: nullif(x, '')) AS f
  FROM like_rows
),
first_pairs AS (SELECT row_id, f[1] AS uid, f[2] AS item, 1 AS copy FROM f),
wide AS (
  SELECT DISTINCT row_id, f, item
  FROM (SELECT row_id, f, unnest(f[2:]) AS item FROM f WHERE len(raw) >= 3 AND strlen(raw[3]) > 1)
)
SELECT row_id, uid, item, CAST(copy AS INTEGER) AS copy FROM first_pairs
UNION ALL
SELECT row_id, f[1] AS uid, item,
       CAST(CASE WHEN item IS NOT DISTINCT FROM f[2] THEN 2 ELSE 1 END AS INTEGER) AS copy
FROM wide
