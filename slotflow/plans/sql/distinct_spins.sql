SELECT dataset, symbols, credits_total, credits_wagered, credits_won, outcome, ts, count(*) AS copies
FROM {flat_spins} AS f
GROUP BY ALL
