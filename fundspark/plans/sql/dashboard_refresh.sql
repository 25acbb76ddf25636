SELECT 'risk_return' AS chart, scheme_name AS label, return_3yr_pct AS value,
       std_dev_ann_pct AS risk, aum_crore / 100 AS size
FROM ratings
UNION ALL
SELECT 'aum_trend', aum_date::VARCHAR, sum(aum_crore), NULL, NULL FROM aum_reports GROUP BY aum_date
UNION ALL
SELECT 'top_states', state, sum(amount_inr), NULL, NULL FROM ledger GROUP BY state
QUALIFY row_number() OVER (ORDER BY sum(rupees) DESC, state NULLS FIRST) <= 15
UNION ALL
SELECT 'sip_trend', strftime(month, '%Y-%m'), sum(amount_inr), NULL, NULL FROM sips GROUP BY month
