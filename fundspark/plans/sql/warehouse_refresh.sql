SELECT 'dim_fund' AS table_name, (SELECT count(*) FROM fund_master) AS source_rows,
       count(*) AS loaded_rows, NULL::DOUBLE AS control_total
FROM funds
UNION ALL
SELECT 'dim_date', count(*), count(*), NULL FROM dates
UNION ALL
SELECT 'fact_nav', (SELECT count(*) FROM daily_nav), count(*), sum(nav)
FROM daily_nav JOIN funds USING (amfi_code)
UNION ALL
SELECT 'fact_transactions', (SELECT count(*) FROM clean_transactions), count(*), sum(amount_inr)
FROM ledger
UNION ALL
SELECT 'fact_performance', (SELECT count(*) FROM scheme_performance), count(*), sum(aum_crore)
FROM ratings
UNION ALL
SELECT 'fact_aum', (SELECT count(*) FROM aum_by_fund_house), count(*), sum(aum_crore)
FROM aum_reports
