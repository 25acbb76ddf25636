-- The mean is rounded half up in whole billionths, since decimals divide as doubles.
SELECT scheme_name, year(nav_date)::INT AS year, month(nav_date)::INT AS month,
       (sum(round(nav * 1e9)::HUGEINT) + 50000 * count(*)) // (100000 * count(*)) / 1e4 AS avg_nav
FROM daily_nav JOIN funds USING (amfi_code) GROUP BY ALL
