WITH months AS (
    SELECT month, map(list(category), list(if(copies = 1, inflow, NULL))) AS cell,
           count(*) FILTER (copies > 1)::INT AS refused_cells
    FROM (SELECT month, category, count(*) AS copies, max(net_inflow) AS inflow
          FROM inflows
          WHERE category IN ('Large Cap', 'Mid Cap', 'Small Cap', 'Flexi Cap', 'Index', 'Thematic',
                             'Balanced', 'Gilt', 'Credit', 'Short Duration', 'Liquid', 'Fixed Term')
          GROUP BY ALL)
    GROUP BY month
)
SELECT month AS inflow_month, cell['Large Cap'] AS large_cap_inflow,
       cell['Mid Cap'] AS mid_cap_inflow, cell['Small Cap'] AS small_cap_inflow,
       cell['Flexi Cap'] AS flexi_cap_inflow, cell['Index'] AS index_inflow,
       cell['Thematic'] AS thematic_inflow, cell['Balanced'] AS balanced_inflow,
       cell['Gilt'] AS gilt_inflow, cell['Credit'] AS credit_inflow,
       cell['Short Duration'] AS short_duration_inflow, cell['Liquid'] AS liquid_inflow,
       cell['Fixed Term'] AS fixed_term_inflow, refused_cells
FROM months
