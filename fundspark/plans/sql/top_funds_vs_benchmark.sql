SELECT *
FROM (SELECT 'fund' AS kind, amfi_code::VARCHAR AS series, nav_date, nav AS level
      FROM observations JOIN scorecard USING (amfi_code) WHERE position <= 5
      UNION ALL
      SELECT 'index', index_name, nav_date, close_value
      FROM aligned_indices WHERE index_name IN ('NIFTY50', 'NIFTY100') AND close_value IS NOT NULL)
WHERE nav_date >= (SELECT max(nav_date) - INTERVAL 3 YEAR FROM observations)
