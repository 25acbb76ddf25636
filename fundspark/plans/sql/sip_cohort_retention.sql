WITH paid AS (
    SELECT DISTINCT investor_id, month, min(month) OVER (PARTITION BY investor_id) AS cohort_month
    FROM sips WHERE investor_id IS NOT NULL
),
grid AS (
    SELECT *, unnest(generate_series(cohort_month, (SELECT max(month) FROM paid),
                                     INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT cohort_month, count(DISTINCT investor_id) AS cohort_size FROM paid GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(investor_id) AS active_investors, active_investors / cohort_size AS retention
FROM grid LEFT JOIN paid USING (cohort_month, month) GROUP BY cohort_month, month, cohort_size
