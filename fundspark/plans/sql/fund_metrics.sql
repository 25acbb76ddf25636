SELECT g.*, r.* EXCLUDE amfi_code, pair_count, if(fitted, m.alpha, NULL) AS alpha,
       if(fitted, m.beta, NULL) AS beta, tracking_error, max_drawdown, expense_ratio_pct
FROM growth g JOIN ratios r USING (amfi_code) JOIN market_fit m USING (amfi_code)
JOIN drawdowns USING (amfi_code) LEFT JOIN first_ratings USING (amfi_code)
