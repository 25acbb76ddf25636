WITH latest AS (SELECT max(month) AS last_month FROM sips),
series AS (
    SELECT amfi_code, date_diff('month', last_month, month) AS month_no,
           coalesce(sum(amount_inr), 0) AS total
    FROM (SELECT amfi_code, last_month,
                 unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month
          FROM (SELECT amfi_code, min(month) AS first_month FROM sips GROUP BY ALL), latest)
    LEFT JOIN sips USING (amfi_code, month) GROUP BY ALL
),
trends AS (
    SELECT amfi_code, count(*)::INT AS months_used, regr_slope(total, month_no) AS slope,
           regr_intercept(total, month_no) AS level
    FROM series GROUP BY amfi_code HAVING months_used >= 6
)
SELECT amfi_code, (last_month + to_months(ahead::INT))::DATE AS forecast_month, months_used,
       if(level + slope * ahead < 0.01, 0, level + slope * ahead) AS forecast
FROM trends, latest, range(1, 4) horizon(ahead)
