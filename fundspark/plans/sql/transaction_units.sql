SELECT * FROM priced
