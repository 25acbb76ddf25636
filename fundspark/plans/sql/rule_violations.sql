SELECT count(*) AS nav_rows, count(DISTINCT amfi_code) AS nav_funds,
       count(*) FILTER (nav <= 0) AS nonpositive_navs,
       (SELECT count(*) FROM typed_transactions WHERE amount_inr <= 0) AS nonpositive_amounts
FROM typed_nav
