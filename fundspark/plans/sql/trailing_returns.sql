SELECT * FROM trailing_growth
