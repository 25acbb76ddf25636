SELECT amfi_code, nav_date, nav / lag(nav, 252) OVER timeline - 1 AS rolling_return,
       stddev_samp(r) OVER past_year * sqrt(252) AS volatility,
       (252 * avg(r) OVER past_year - 0.065) / nullif(volatility, 0) AS sharpe
FROM own_returns
WINDOW timeline AS (PARTITION BY amfi_code ORDER BY nav_date),
       past_year AS (PARTITION BY amfi_code ORDER BY nav_date ROWS 251 PRECEDING)
QUALIFY rolling_return IS NOT NULL
