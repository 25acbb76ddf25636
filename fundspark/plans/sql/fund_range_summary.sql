SELECT grouping(f.fund_house, f.category, risk_category)::INT AS rolled_up,
       f.fund_house, f.category, risk_category, count(*) AS fund_count,
       avg(f.expense_ratio_pct) AS avg_expense_ratio, sum(aum_crore) AS total_aum_crore
FROM funds f LEFT JOIN first_ratings USING (amfi_code)
GROUP BY CUBE (f.fund_house, f.category, risk_category) HAVING count(*) > 0
