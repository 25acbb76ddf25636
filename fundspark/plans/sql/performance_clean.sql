SELECT * EXCLUDE (expense_ratio_pct, morningstar_rating, risk_grade, anomaly_flag, expense_flag),
       expense_ratio_pct, morningstar_rating, risk_grade, anomaly_flag, expense_flag
FROM clean_performance
