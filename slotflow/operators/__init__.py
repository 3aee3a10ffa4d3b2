"""DataFrame operators: spins, counts, PAR sheets, combinations, likes, text, cars, logs and documents."""
