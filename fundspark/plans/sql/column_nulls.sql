WITH figures AS (
    SELECT 'nav_history' AS table_name,
           (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)))
    FROM nav_history
    UNION ALL BY NAME
    SELECT 'investor_transactions' AS table_name,
           (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)))
    FROM (SELECT * REPLACE (if(isfinite(annual_income_lakh), annual_income_lakh, NULL)
                                AS annual_income_lakh)
          FROM investor_transactions)
    UNION ALL BY NAME
    SELECT 'scheme_performance' AS table_name,
           (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)))
    FROM (SELECT * REPLACE (if(isfinite(aum_crore), aum_crore, NULL) AS aum_crore)
          FROM scheme_performance)
)
SELECT table_name, column_name,
       CASE it[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(it[1]) END
           AS data_type,
       it[2] AS row_count, it[2] - it[3] AS null_count
FROM (UNPIVOT figures ON * EXCLUDE (table_name, src_seq) INTO NAME column_name VALUE it)
