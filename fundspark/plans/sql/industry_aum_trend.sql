SELECT aum_date, sum(aum_crore) AS total_aum FROM aum_reports GROUP BY aum_date
