SELECT transaction_date, category, count(*) AS tx_count, sum(amount_inr) AS total_amount,
       sum(amount_inr) FILTER (transaction_type = 'SIP') AS sip_amount,
       sum(amount_inr) FILTER (transaction_type = 'Lumpsum') AS lumpsum_amount,
       sum(amount_inr) FILTER (transaction_type = 'Redemption') AS redemption_amount
FROM ledger GROUP BY ALL
