SELECT word, freq, CAST(row_number() OVER (ORDER BY freq DESC, word) AS INTEGER) AS rank
FROM word_freqs
QUALIFY rank <= 100
