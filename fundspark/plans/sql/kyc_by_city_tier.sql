SELECT city_tier, kyc_status, count(*) AS tx_count FROM ledger GROUP BY ALL
