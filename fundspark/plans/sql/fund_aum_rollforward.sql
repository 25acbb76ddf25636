WITH moves AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM priced WHERE units IS NOT NULL
),
months AS (
    SELECT amfi_code, unnest(generate_series(min(month), (SELECT max(month) FROM moves),
                                             INTERVAL 1 MONTH))::DATE AS aum_month
    FROM moves GROUP BY amfi_code
),
accounts AS (
    SELECT amfi_code, aum_month, investor_id, sum(units) AS held,
           sum(if(month = aum_month, sign(units) * amount_inr, 0)) AS flow
    FROM months JOIN moves USING (amfi_code) WHERE month <= aum_month GROUP BY ALL
),
books AS (
    SELECT b.amfi_code, aum_month, flow, folio_count, held * nav AS closing,
           lag(held * nav, 1, 0) OVER (PARTITION BY b.amfi_code ORDER BY aum_month) AS opening
    FROM (SELECT amfi_code, aum_month, sum(held) AS held, sum(flow) AS flow,
                 count(investor_id) FILTER (held > 0.000001) AS folio_count
          FROM accounts GROUP BY ALL) b
    ASOF JOIN observations o ON o.amfi_code = b.amfi_code AND last_day(aum_month) >= o.nav_date
)
SELECT amfi_code, aum_month,
       round(opening, 2) AS opening_value,
       round(flow::DECIMAL(38, 6), 2)::DOUBLE AS net_flow,
       round(closing - opening - flow, 2) AS market_gain,
       round(closing, 2) AS closing_value, folio_count
FROM books
