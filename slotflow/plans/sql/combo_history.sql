SELECT dataset, symbols, count(*) AS n,
       list({'ts': ts, 'credits_wagered': credits_wagered, 'credits_won': credits_won}
            ORDER BY ts ASC NULLS FIRST, credits_wagered ASC NULLS FIRST, credits_won ASC NULLS FIRST) AS history
FROM {flat_spins} AS f
WHERE len(symbols) = 3
GROUP BY dataset, symbols
