SELECT * FROM {flat_spins} AS f WHERE len(symbols) >= 2 AND symbols[2] IN ('Jackpot', 'Cherry')
