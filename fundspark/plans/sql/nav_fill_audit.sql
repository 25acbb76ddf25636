SELECT amfi_code, count(*) AS rows_before, count(*) - count(day) AS invalid_rows,
       count(day) - count(DISTINCT day) AS duplicate_rows,
       coalesce(max(day) - min(day) + 1, 0) - count(DISTINCT day) AS added_rows,
       coalesce(max(day) - min(day) + 1, 0) AS rows_after, 0::BIGINT AS null_navs
FROM (SELECT amfi_code, if(amfi_code IS NOT NULL AND nav > 0, nav_date, NULL) AS day FROM typed_nav)
GROUP BY amfi_code
