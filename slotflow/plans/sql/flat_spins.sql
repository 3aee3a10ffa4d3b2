SELECT * FROM {flat_spins} AS f
