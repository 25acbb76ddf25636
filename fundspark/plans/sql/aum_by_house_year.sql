WITH reports AS (
    FROM aum_by_fund_house
    WHERE fund_house IS NOT NULL AND aum_date IS NOT NULL AND isfinite(aum_crore)
)
SELECT fund_house, year(aum_date)::INT AS year, avg(aum_crore) AS avg_aum_crore,
       fund_house = (SELECT fund_house FROM reports ORDER BY aum_crore DESC, fund_house LIMIT 1)
           AS highlighted
FROM reports GROUP BY fund_house, year
