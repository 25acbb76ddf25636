SELECT amfi_code, nav_date, nav,
       CASE WHEN nav_date BETWEEN '2023-04-01' AND '2023-12-31' THEN 'Bull Run'
            WHEN nav_date BETWEEN '2024-09-01' AND '2024-11-30' THEN 'Correction' END AS regime
FROM observations
