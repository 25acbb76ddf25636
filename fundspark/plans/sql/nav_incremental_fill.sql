SELECT * FROM daily_nav
