-- The mean is rounded half away from zero in whole millionths, since decimals divide as doubles.
SELECT category, fund_count,
       sign(total) * ((abs(total) + 5000 * rated) // (10000 * rated)) / 100 AS avg_expense_ratio
FROM (SELECT category, count(*) AS fund_count, count(expense_ratio_pct) AS rated,
             sum(round(expense_ratio_pct * 1e6)::HUGEINT) AS total
      FROM ratings GROUP BY category)
