WITH returns AS (
    SELECT amfi_code, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1 AS r
    FROM daily_nav
),
thresholds AS (SELECT amfi_code, quantile_cont(r, 0.05) AS threshold FROM returns GROUP BY ALL)
SELECT fund_id, amfi_code, round(threshold, 6) AS var_95,
       round(avg(r) FILTER (r <= threshold + 1e-15), 6) AS cvar_95
FROM returns JOIN thresholds USING (amfi_code) JOIN funds USING (amfi_code)
GROUP BY fund_id, amfi_code, threshold
