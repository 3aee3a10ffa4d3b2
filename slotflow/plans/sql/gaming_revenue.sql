WITH flat AS (SELECT * FROM {flat_spins} AS f),
priced AS (
  SELECT f.*, CASE WHEN w.line LIKE '%}}' AND json_valid(left(w.line, length(w.line) - 1)) THEN left(w.line, length(w.line) - 1)
                   ELSE w.line END AS js
  FROM flat f JOIN wager_lines w USING (line_id)
),
amounts AS (
  SELECT *,
    CASE WHEN json_type(js, '$.currencyWagered.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN round(CAST(json_extract_string(js, '$.currencyWagered.value') AS DECIMAL(30, 8)), 2) END AS w,
    CASE WHEN json_type(js, '$.currencyWon.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN round(CAST(json_extract_string(js, '$.currencyWon.value') AS DECIMAL(30, 8)), 2) END AS v
  FROM priced
),
spins AS (
  SELECT DISTINCT dataset, symbols, credits_total, credits_wagered, credits_won, outcome, ts, w, v FROM amounts
)
SELECT dataset, CAST(ts AS DATE) AS day, count(*) AS spins, count(*) FILTER (WHERE w IS NULL OR v IS NULL) AS unpriced,
       coalesce(sum(w) FILTER (WHERE w IS NOT NULL AND v IS NOT NULL), 0) AS wagered,
       coalesce(sum(v) FILTER (WHERE w IS NOT NULL AND v IS NOT NULL), 0) AS won,
       coalesce(sum(w - v) FILTER (WHERE w IS NOT NULL AND v IS NOT NULL), 0) AS kept
FROM spins GROUP BY ALL
