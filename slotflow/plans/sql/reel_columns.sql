SELECT line_id, symbols[1] AS reel1, symbols[2] AS reel2, symbols[3] AS reel3, symbols[4] AS reel4,
       symbols[5] AS reel5
FROM {flat_spins} AS f
