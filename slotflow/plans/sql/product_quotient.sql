SELECT line_id, 'product' AS kind, CAST(credits_won AS DOUBLE) * credits_wagered AS value FROM {flat_spins} AS f
UNION ALL
SELECT line_id, 'quotient' AS kind,
       CASE WHEN credits_wagered <> 0 THEN CAST(credits_won AS DOUBLE) / credits_wagered END AS value
FROM {flat_spins} AS f
