WITH pairs AS (
  SELECT DISTINCT row_id, f[1] AS uid, item
  FROM (SELECT row_id, f, unnest(f[2:]) AS item
        FROM (SELECT row_id, list_transform(string_split(line, ','), lambda x: nullif(x, '')) AS f FROM like_rows))
  WHERE item IS NOT NULL AND f[1] IS NOT NULL
),
likes AS (
  SELECT DISTINCT uid, item FROM pairs WHERE item IN (SELECT item FROM pairs GROUP BY item HAVING count(*) >= 50)
),
likers AS (SELECT item, count(*) AS n FROM likes GROUP BY item),
shared AS (
  SELECT a.item, b.item AS other_item, count(*) AS common FROM likes a JOIN likes b ON a.uid = b.uid AND a.item <> b.item
  GROUP BY ALL
),
scored AS (
  SELECT s.*, s.common / (a.n + b.n - s.common) AS similarity
  FROM shared s JOIN likers a ON a.item = s.item JOIN likers b ON b.item = s.other_item
),
ranked AS (
  SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY similarity DESC, other_item) AS INTEGER) AS rank,
         other_item, common, similarity
  FROM scored
)
SELECT * FROM ranked WHERE rank <= 10
