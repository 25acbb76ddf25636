WITH peers AS (
    FROM (SELECT amfi_code, sub_category, -return_3y AS "30", -sharpe AS "25", -alpha AS "20",
                 expense_ratio_pct AS "15", -max_drawdown AS "10"
          FROM funds JOIN trailing_growth USING (amfi_code) JOIN ratios USING (amfi_code)
          JOIN own_benchmark_fit USING (amfi_code) JOIN drawdowns USING (amfi_code))
    WHERE COLUMNS(*) IS NOT NULL
),
ranks AS (
    SELECT amfi_code, sub_category, weight_pct::INT AS weight_pct,
           rank() OVER (PARTITION BY sub_category, weight_pct ORDER BY round(value, 9))
               + (count(*) OVER (PARTITION BY sub_category, weight_pct, round(value, 9)) - 1) / 2
               AS place
    FROM peers UNPIVOT (value FOR weight_pct IN ("30", "25", "20", "15", "10"))
)
SELECT amfi_code, sub_category, count(*) OVER (PARTITION BY sub_category) AS peer_count,
       sum(weight_pct * place) / 100 AS score,
       row_number() OVER (PARTITION BY sub_category ORDER BY score, amfi_code) AS position
FROM ranks GROUP BY amfi_code, sub_category
