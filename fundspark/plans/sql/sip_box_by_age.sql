WITH boxes AS (
    SELECT age_group, count(*) AS sip_count, quantile_cont(amount_inr, 0.25) AS q1,
           quantile_cont(amount_inr, 0.5) AS median, quantile_cont(amount_inr, 0.75) AS q3
    FROM sips GROUP BY age_group
)
SELECT boxes.*, min(amount_inr) FILTER (amount_inr >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(amount_inr) FILTER (amount_inr <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (amount_inr NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
           AS outlier_count
FROM boxes JOIN sips USING (age_group) GROUP BY ALL
