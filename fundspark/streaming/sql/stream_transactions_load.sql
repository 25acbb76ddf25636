SELECT t.src_seq,
       CASE WHEN t.transaction_date IS NULL THEN 'bad_date'
            WHEN t.transaction_type = 'Unknown' THEN 'unknown_type'
            WHEN coalesce(t.amount_inr, 0) <= 0 THEN 'bad_amount'
            WHEN t.amfi_code IS NULL THEN 'no_code'
            WHEN l.src_seq IS NULL THEN 'unknown_fund'
            ELSE 'loaded' END AS outcome,
       l.fund_id, l.transaction_date, l.transaction_type, l.amount_inr, l.kyc_status
FROM typed_transactions t LEFT JOIN ledger l ON l.src_seq = t.src_seq
