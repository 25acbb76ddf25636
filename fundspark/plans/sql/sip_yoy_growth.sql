WITH years AS (
    SELECT year(transaction_date)::INT AS year, sum(rupees) AS total FROM sips GROUP BY ALL
)
SELECT this.year, this.total::DOUBLE AS current_year_sip, before.total::DOUBLE AS previous_year_sip,
       round((this.total / before.total - 1) * 100, 2) AS yoy_growth_pct
FROM years this LEFT JOIN years before ON before.year = this.year - 1
