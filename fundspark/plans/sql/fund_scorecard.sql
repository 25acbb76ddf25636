SELECT * FROM scorecard
