WITH slices AS (
    SELECT category, year(transaction_date)::INT AS year,
           count(*) AS total_transactions, sum(amount_inr) AS total_investment,
           sum(amount_inr) FILTER (transaction_type = 'SIP') AS sip_amount,
           sum(amount_inr) FILTER (transaction_type = 'Lumpsum') AS lumpsum_amount,
           sum(amount_inr) FILTER (transaction_type = 'Redemption') AS redemption_amount
    FROM ledger GROUP BY ALL
),
averages AS (
    SELECT category, avg(return_3yr_pct) AS avg_return, avg(std_dev_ann_pct) AS avg_risk,
           avg(sharpe_ratio) AS avg_sharpe, avg(alpha) AS avg_alpha, avg(beta) AS avg_beta
    FROM ratings GROUP BY category
)
SELECT s.category, s.year,
       (SELECT sum(aum_crore) FROM aum_reports WHERE year(aum_date) = s.year) AS total_aum,
       (SELECT count(*) FROM funds f WHERE f.category IS NOT DISTINCT FROM s.category)
           AS total_schemes,
       s.* EXCLUDE (category, year), a.* EXCLUDE category
FROM slices s LEFT JOIN averages a ON a.category IS NOT DISTINCT FROM s.category
