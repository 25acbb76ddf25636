WITH keys (table_name, column_name, kind) AS (
    VALUES ('dim_fund', 'fund_id', 'primary'), ('dim_fund', 'amfi_code', 'unique'),
           ('dim_date', 'date_id', 'primary'), ('dim_date', 'calendar_date', 'unique'),
           ('fact_nav', 'nav_id', 'primary'), ('fact_nav', 'fund_id', 'foreign'),
           ('fact_nav', 'date_id', 'foreign'),
           ('fact_transactions', 'tx_id', 'primary'), ('fact_transactions', 'fund_id', 'foreign'),
           ('fact_transactions', 'date_id', 'foreign'),
           ('fact_performance', 'perf_id', 'primary'), ('fact_performance', 'fund_id', 'foreign'),
           ('fact_aum', 'aum_id', 'primary'), ('fact_aum', 'date_id', 'foreign')
),
cells (owner, role, value, is_orphan) AS (
    SELECT 'dim_fund', 'primary', fund_id::VARCHAR, false FROM star_dim_fund
    UNION ALL SELECT 'dim_fund', 'unique', amfi_code, false FROM star_dim_fund
    UNION ALL SELECT 'dim_date', 'primary', date_id::VARCHAR, false FROM star_dim_date
    UNION ALL SELECT 'dim_date', 'unique', calendar_date::VARCHAR, false FROM star_dim_date
    UNION ALL SELECT fact_name, 'primary', row_id::VARCHAR, false FROM star_facts
    UNION ALL SELECT fact_name, 'fund_id', fund_id::VARCHAR,
                     NOT EXISTS (FROM star_dim_fund d WHERE d.fund_id = f.fund_id) FROM star_facts f
    UNION ALL SELECT fact_name, 'date_id', date_id::VARCHAR,
                     NOT EXISTS (FROM star_dim_date d WHERE d.date_id = f.date_id) FROM star_facts f
)
SELECT table_name, column_name, kind, count(owner) AS checked,
       count(owner) - count(value) AS null_keys,
       CASE kind WHEN 'primary' THEN count(owner) - count(DISTINCT value)
                 WHEN 'unique' THEN count(value) - count(DISTINCT value)
                 ELSE count(value) FILTER (is_orphan) END AS violations
FROM keys LEFT JOIN cells ON owner = table_name AND role = if(kind = 'foreign', column_name, kind)
GROUP BY table_name, column_name, kind
