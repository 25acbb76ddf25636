SELECT row_number() OVER (ORDER BY src_seq) AS perf_id, fund_id, return_1yr_pct, return_3yr_pct,
       return_5yr_pct, benchmark_3yr_pct, alpha, beta, sharpe_ratio, sortino_ratio,
       std_dev_ann_pct, max_drawdown_pct, aum_crore, expense_ratio_pct, morningstar_rating,
       anomaly_flag, expense_flag
FROM ratings
