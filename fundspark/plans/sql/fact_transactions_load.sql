SELECT row_number() OVER (ORDER BY src_seq) AS tx_id, investor_id, fund_id, date_id,
       transaction_type, amount_inr, kyc_status, state, city, city_tier, age_group, gender,
       annual_income_lakh, payment_mode
FROM ledger JOIN dates ON date = transaction_date
