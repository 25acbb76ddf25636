WITH updates AS (
    FROM quotes WHERE nav_date IS NOT NULL AND nav > 0
    QUALIFY row_number() OVER (PARTITION BY amfi_code, nav_date
                               ORDER BY fetched_at DESC, fetch_id DESC, position) = 1
)
SELECT amfi_code, nav_date, coalesce(u.nav, o.nav) AS nav,
       CASE WHEN o.nav IS NULL THEN 'inserted' WHEN o.nav <> u.nav THEN 'updated'
            ELSE 'unchanged' END AS action,
       fetch_id
FROM observations o FULL JOIN updates u USING (amfi_code, nav_date)
