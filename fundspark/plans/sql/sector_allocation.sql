SELECT sector, coalesce(sum(weight) FILTER (isfinite(weight)), 0) AS total_weight,
       total_weight / nullif(sum(total_weight) OVER (), 0) AS share
FROM portfolio_holdings JOIN funds USING (amfi_code)
WHERE category = 'Equity' AND sector IS NOT NULL GROUP BY sector
