SELECT city_tier, transaction_type, count(*) AS total_transactions,
       sum(amount_inr) AS total_investment,
       sum(total_investment) FILTER (transaction_type = 'SIP') OVER tier AS sip_amount,
       sum(total_investment) FILTER (transaction_type = 'Lumpsum') OVER tier AS lumpsum_amount,
       sum(total_investment) FILTER (transaction_type = 'Redemption') OVER tier AS redemption_amount
FROM ledger GROUP BY city_tier, transaction_type WINDOW tier AS (PARTITION BY city_tier)
