WITH cells AS (
    SELECT 'fund_master' AS subject, [*COLUMNS(* EXCLUDE src_seq)] AS fields
    FROM (SELECT COLUMNS(*)::VARCHAR FROM master)
    UNION ALL
    SELECT 'nav_history', [amfi_code::VARCHAR, nav_date, nav] FROM nav_history
    UNION ALL
    SELECT 'aum_by_fund_house', [aum_date::VARCHAR, fund_house, num_schemes::VARCHAR,
                                 if(isfinite(aum_crore), aum_crore::VARCHAR, NULL)]
    FROM aum_by_fund_house
    UNION ALL
    SELECT 'monthly_sip_inflows',
           [inflow_month, if(isfinite(sip_inflow), sip_inflow::VARCHAR, NULL)]
    FROM monthly_sip_inflows
    UNION ALL
    SELECT 'category_inflows',
           [category, inflow_month, if(isfinite(net_inflow), net_inflow::VARCHAR, NULL)]
    FROM category_inflows
    UNION ALL
    SELECT 'industry_folio_count',
           [report_date::VARCHAR, if(isfinite(folio_count), folio_count::VARCHAR, NULL)]
    FROM industry_folio_count
    UNION ALL
    SELECT 'scheme_performance', [*COLUMNS(* EXCLUDE src_seq)]
    FROM (SELECT COLUMNS(* EXCLUDE aum_crore)::VARCHAR,
                 if(isfinite(aum_crore), aum_crore::VARCHAR, NULL) AS aum
          FROM scheme_performance)
    UNION ALL
    SELECT 'investor_transactions', [*COLUMNS(* EXCLUDE src_seq)]
    FROM (SELECT COLUMNS(* EXCLUDE annual_income_lakh)::VARCHAR,
                 if(isfinite(annual_income_lakh), annual_income_lakh::VARCHAR, NULL) AS income
          FROM investor_transactions)
    UNION ALL
    SELECT 'portfolio_holdings',
           [amfi_code::VARCHAR, portfolio_date::VARCHAR, security_id::VARCHAR,
            security_name, sector, if(isfinite(weight), weight::VARCHAR, NULL)]
    FROM portfolio_holdings
    UNION ALL
    SELECT 'benchmark_indices',
           [index_date::VARCHAR, index_name, if(isfinite(close_value), close_value::VARCHAR, NULL)]
    FROM benchmark_indices
),
widths(subject, width) AS (
    VALUES ('fund_master', 15), ('nav_history', 3), ('aum_by_fund_house', 4),
           ('monthly_sip_inflows', 2), ('category_inflows', 3), ('industry_folio_count', 2),
           ('scheme_performance', 19), ('investor_transactions', 13), ('portfolio_holdings', 6),
           ('benchmark_indices', 3)
),
profiles AS (
    SELECT subject, count(fields) AS "rows", width::BIGINT AS "columns",
           coalesce(sum(width - list_count(fields)), 0)::BIGINT AS "nulls",
           count(fields) - count(DISTINCT fields) AS duplicates
    FROM widths LEFT JOIN cells USING (subject) GROUP BY subject, width
),
summary AS (
    SELECT 'master' AS subject, count(DISTINCT fund_house) AS unique_fund_houses,
           count(DISTINCT category) AS unique_categories,
           count(DISTINCT sub_category) AS unique_subcategories,
           count(DISTINCT amfi_code) AS total_codes
    FROM fund_master
),
codes AS (
    SELECT 'codes' AS subject, count(f.amfi_code) FILTER (n.amfi_code IS NOT NULL) AS matched,
           count(f.amfi_code) FILTER (n.amfi_code IS NULL) AS missing_in_nav,
           count(n.amfi_code) FILTER (f.amfi_code IS NULL) AS extra_in_nav
    FROM funds f FULL JOIN (SELECT DISTINCT amfi_code FROM nav_history) n
        ON f.amfi_code = n.amfi_code
)
FROM (UNPIVOT profiles ON * EXCLUDE subject INTO NAME metric VALUE value)
UNION ALL FROM (UNPIVOT summary ON * EXCLUDE subject INTO NAME metric VALUE value)
UNION ALL FROM (UNPIVOT codes ON * EXCLUDE subject INTO NAME metric VALUE value)
