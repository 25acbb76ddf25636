SELECT * FROM correlated_pairs
