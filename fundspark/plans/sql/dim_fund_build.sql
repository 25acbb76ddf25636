SELECT fund_id, amfi_code::VARCHAR AS amfi_code, scheme_name, fund_house, category, sub_category,
       plan_type, launch_date, benchmark_name, expense_ratio_pct, exit_load_pct, min_sip_amount,
       min_lumpsum_amount, fund_manager, risk_category AS risk_grade, sebi_category_code
FROM funds
