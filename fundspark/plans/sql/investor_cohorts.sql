WITH per_fund AS (
    SELECT cohort_year, fund_id, count(*) AS trades, sum(amount_inr) AS amount
    FROM (SELECT *, year(min(transaction_date) OVER (PARTITION BY investor_id))::INT AS cohort_year
          FROM ledger WHERE investor_id IS NOT NULL)
    GROUP BY ALL
)
SELECT cohort_year, sum(amount) / sum(trades) AS avg_investment, sum(amount) AS total_invested,
       first(fund_id ORDER BY trades DESC, fund_id) AS fund_id
FROM per_fund GROUP BY cohort_year
