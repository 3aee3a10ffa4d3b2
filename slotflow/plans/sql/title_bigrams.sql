WITH w AS (
  SELECT oid, regexp_split_to_array(regexp_replace(lower(title), '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS w
  FROM titles
  WHERE title IS NOT NULL AND length(regexp_replace(title, '^[ \t]+|[ \t]+$', '', 'g')) > 0
)
SELECT oid, CAST(i AS INTEGER) AS pos, w[i] || ' ' || w[i + 1] AS bigram
FROM (SELECT oid, w, unnest(range(1, len(w))) AS i FROM w)
