SELECT * FROM ratios
