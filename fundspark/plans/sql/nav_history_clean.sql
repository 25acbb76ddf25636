SELECT amfi_code, nav_date, nav FROM daily_nav
