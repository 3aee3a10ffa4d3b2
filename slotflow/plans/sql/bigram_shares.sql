WITH w AS (
  SELECT oid, regexp_split_to_array(regexp_replace(lower(title), '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS w
  FROM titles
  WHERE title IS NOT NULL AND length(regexp_replace(title, '^[ \t]+|[ \t]+$', '', 'g')) > 0
),
grams AS (
  SELECT w[i] AS first, w[i] || ' ' || w[i + 1] AS bigram
  FROM (SELECT oid, w, unnest(range(1, len(w))) AS i FROM w)
),
top AS (
  SELECT word FROM word_freqs ORDER BY freq DESC, word LIMIT 100
),
counts AS (
  SELECT t.word, g.bigram, count(*) AS n FROM grams g JOIN top t ON g.first = t.word GROUP BY ALL
)
SELECT word, bigram, 100.0 * n / sum(n) OVER (PARTITION BY word) AS pct, n FROM counts
