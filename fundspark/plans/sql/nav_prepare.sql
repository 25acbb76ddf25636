SELECT amfi_code, nav_date, nav,
       row_number() OVER (PARTITION BY amfi_code ORDER BY nav_date) AS obs_no, src_seq
FROM observations
