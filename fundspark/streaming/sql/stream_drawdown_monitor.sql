SELECT amfi_code, count(*) AS obs_count, max(nav_date) AS latest_date,
       arg_max(nav, nav_date) AS latest_nav,
       first(nav_date ORDER BY nav DESC, nav_date) AS peak_date,
       max(nav) AS peak_nav, latest_nav / peak_nav - 1 AS drawdown, drawdown < -0.1 AS alert
FROM observations GROUP BY amfi_code
