SELECT dataset, symbols, count(*) AS n FROM {flat_spins} AS f GROUP BY ALL
