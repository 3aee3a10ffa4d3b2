WITH codes AS (SELECT code FROM paytable UNION SELECT 'zzz'),
factors AS (SELECT CAST(f AS INTEGER) AS factor FROM range(-2, 4) AS t(f))
SELECT c.code, f.factor,
  CAST(CASE WHEN p.award IS NULL THEN 1
            WHEN f.factor >= 0 THEN p.award * f.factor
            ELSE trunc(p.award / abs(f.factor)) END AS BIGINT) AS scaled
FROM codes c CROSS JOIN factors f LEFT JOIN paytable p ON p.code = c.code
