SELECT row_number() OVER (ORDER BY expense_ratio_pct, scheme_name NULLS FIRST) AS position,
       scheme_name, expense_ratio_pct
FROM ratings WHERE expense_ratio_pct < 1
