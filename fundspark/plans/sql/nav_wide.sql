WITH quoted AS (
    SELECT fund_house, amfi_code, nav_date, nav FROM observations JOIN funds USING (amfi_code)
)
SELECT fund_house, nav_date, list(amfi_code ORDER BY amfi_code) AS amfi_codes,
       list(nav ORDER BY amfi_code) AS navs
FROM (SELECT DISTINCT fund_house, amfi_code FROM quoted)
JOIN (SELECT DISTINCT fund_house, nav_date FROM quoted) USING (fund_house)
LEFT JOIN quoted USING (fund_house, amfi_code, nav_date)
GROUP BY fund_house, nav_date
