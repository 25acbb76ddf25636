SELECT *
FROM (SELECT sum(aum_crore) AS total_aum FROM aum_reports),
     (SELECT count(*) AS total_schemes FROM funds),
     (SELECT count(*) AS total_transactions, sum(amount_inr) AS total_investment,
             sum(amount_inr) FILTER (transaction_type = 'SIP') AS sip_amount,
             sum(amount_inr) FILTER (transaction_type = 'Lumpsum') AS lumpsum_amount,
             sum(amount_inr) FILTER (transaction_type = 'Redemption') AS redemption_amount
      FROM ledger),
     (SELECT avg(return_3yr_pct) AS avg_return, avg(std_dev_ann_pct) AS avg_risk,
             avg(sharpe_ratio) AS avg_sharpe, avg(alpha) AS avg_alpha, avg(beta) AS avg_beta
      FROM ratings)
