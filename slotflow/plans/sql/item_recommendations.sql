WITH similar_items AS ({similar_items}),
likes AS (
  SELECT DISTINCT f[1] AS uid, item
  FROM (SELECT f, unnest(f[2:]) AS item
        FROM (SELECT list_transform(string_split(line, ','), lambda x: nullif(x, '')) AS f FROM like_rows))
  WHERE item IS NOT NULL AND f[1] IS NOT NULL
),
offered AS (
  SELECT l.uid, s.other_item AS item, round(sum(s.similarity), 9) AS score, count(*) AS reasons
  FROM likes l JOIN similar_items s ON s.item = l.item GROUP BY ALL
),
ranked AS (
  SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, item) AS INTEGER) AS rank, item, score, reasons
  FROM offered o WHERE NOT EXISTS (SELECT 1 FROM likes l WHERE l.uid = o.uid AND l.item = o.item)
)
SELECT * FROM ranked WHERE rank <= 10
