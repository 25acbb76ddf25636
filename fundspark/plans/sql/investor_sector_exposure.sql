SELECT investor_id, sector_name AS sector, sum(market_value * weight / 100) AS exposure,
       exposure / sum(exposure) OVER (PARTITION BY investor_id) AS share
FROM positions JOIN holdings USING (amfi_code)
WHERE market_value > 0 GROUP BY investor_id, sector_name
