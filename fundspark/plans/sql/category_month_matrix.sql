SELECT category, month AS inflow_month, coalesce(sum(net_inflow), 0) AS net_inflow
FROM (FROM (SELECT DISTINCT category FROM inflows), (SELECT DISTINCT month FROM inflows))
LEFT JOIN inflows USING (category, month)
GROUP BY ALL
