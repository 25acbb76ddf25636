WITH months AS (
    SELECT amfi_code, month, sum(if(transaction_type = 'SIP', rupees, 0)) AS sip,
           sum(if(transaction_type = 'Lumpsum', rupees, 0)) AS lumpsum,
           sum(if(transaction_type = 'Redemption', rupees, 0)) AS redemption,
           sip + lumpsum - redemption AS net, count(DISTINCT investor_id) AS investor_count
    FROM ledger WHERE transaction_type IS NOT NULL GROUP BY amfi_code, month
)
SELECT amfi_code, month AS flow_month, round(sip, 2)::DOUBLE AS sip_amount,
       round(lumpsum, 2)::DOUBLE AS lumpsum_amount,
       round(redemption, 2)::DOUBLE AS redemption_amount, round(net, 2)::DOUBLE AS net_flow,
       round(sum(net) OVER (PARTITION BY amfi_code ORDER BY month), 2)::DOUBLE
           AS cumulative_net_flow,
       investor_count
FROM months
