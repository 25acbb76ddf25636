SELECT row_number() OVER (ORDER BY src_seq) AS aum_id, fund_house, date_id, aum_crore, num_schemes
FROM aum_reports JOIN dates ON date = aum_date
