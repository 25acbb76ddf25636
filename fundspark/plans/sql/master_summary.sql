WITH firsts AS (
    SELECT role, value, min(src_seq) AS first_seen
    FROM (SELECT * REPLACE (amfi_code::VARCHAR AS amfi_code) FROM fund_master)
    UNPIVOT (value FOR role IN (fund_house, category, sub_category, risk_category, amfi_code))
    GROUP BY role, value
),
lists AS (
    SELECT coalesce(list(value ORDER BY first_seen) FILTER (role = 'fund_house'), []) AS houses,
           coalesce(list(value ORDER BY first_seen) FILTER (role = 'category'), []) AS categories,
           coalesce(list(value ORDER BY first_seen) FILTER (role = 'sub_category'), []) AS styles,
           coalesce(list(value ORDER BY first_seen) FILTER (role = 'risk_category'), []) AS grades,
           coalesce(list(value ORDER BY first_seen) FILTER (role = 'amfi_code'), []) AS codes
    FROM firsts
)
SELECT (SELECT count(*) FROM fund_master) AS row_count, len(houses) AS unique_fund_houses,
       houses[:10] AS fund_houses_sample, len(categories) AS unique_categories,
       categories[:10] AS categories_sample, len(styles) AS unique_subcategories,
       grades AS risk_grades, 'amfi_code' AS code_column, codes[:10] AS sample_codes,
       len(codes) AS total_codes
FROM lists
