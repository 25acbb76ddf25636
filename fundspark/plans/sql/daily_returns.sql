SELECT amfi_code, nav_date, r AS daily_return FROM own_returns
