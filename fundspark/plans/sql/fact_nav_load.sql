SELECT row_number() OVER (ORDER BY amfi_code, nav_date) AS nav_id, fund_id, date_id, nav
FROM daily_nav JOIN funds USING (amfi_code) JOIN dates ON date = nav_date
