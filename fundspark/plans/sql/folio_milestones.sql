SELECT report_date, if(isfinite(folio_count), folio_count, NULL) AS folio_count,
       CASE strftime(report_date, '%Y-%m') WHEN '2021-06' THEN 'Online onboarding'
            WHEN '2023-04' THEN 'Fee reform' WHEN '2024-12' THEN 'Small-town drive' END AS milestone
FROM industry_folio_count WHERE report_date IS NOT NULL
