SELECT amfi_code, nav_date, nav, median(nav) OVER around AS median_nav, nav / median_nav AS ratio
FROM observations
WINDOW around AS (PARTITION BY amfi_code ORDER BY nav_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER around >= 3 AND (ratio > 1.25 OR ratio < 0.8)
