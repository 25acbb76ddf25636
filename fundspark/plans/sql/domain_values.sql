SELECT 'transaction_type' AS column_name, transaction_type AS raw_value, count(*) AS row_count
FROM investor_transactions GROUP BY transaction_type
UNION ALL
SELECT 'kyc_status', kyc_status, count(*) FROM investor_transactions GROUP BY kyc_status
