SELECT dataset, symbols, count(*) AS n FROM {flat_spins} AS f
WHERE len(symbols) = 3 AND NOT list_contains(symbols, 'Blank')
GROUP BY ALL
