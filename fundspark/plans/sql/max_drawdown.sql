SELECT * FROM drawdowns
