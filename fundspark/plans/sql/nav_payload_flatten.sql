SELECT fetch_id, position, amfi_code, nav_date, nav FROM quotes
