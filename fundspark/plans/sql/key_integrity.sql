SELECT 'fund_code_unique' AS constraint_name, count(*) AS checked,
       count(*) FILTER (versions > 1) AS violations
FROM (SELECT count(*) AS versions
      FROM (SELECT DISTINCT * EXCLUDE src_seq FROM master WHERE amfi_code IS NOT NULL)
      GROUP BY amfi_code)
UNION ALL
SELECT 'nav_fund', count(*), count(*) - count(fund_id)
FROM daily_nav LEFT JOIN funds USING (amfi_code)
UNION ALL
SELECT 'transactions_fund', count(*), count(*) - count(fund_id)
FROM clean_transactions LEFT JOIN funds USING (amfi_code)
UNION ALL
SELECT 'performance_fund', count(*), count(*) - count(fund_id)
FROM scheme_performance LEFT JOIN funds USING (amfi_code)
UNION ALL
SELECT 'aum_date', count(*), count(*) - count(aum_date) FROM aum_by_fund_house
