-- The terms that the queries beside this file are stated in, in DuckDB's dialect.
-- Each query is appended to this WITH clause, and only the terms that it uses are evaluated.
WITH
master AS (
    SELECT * REPLACE (
        if(isfinite(expense_ratio_pct), expense_ratio_pct, NULL) AS expense_ratio_pct,
        if(isfinite(exit_load_pct), exit_load_pct, NULL) AS exit_load_pct,
        if(isfinite(min_sip_amount), min_sip_amount, NULL) AS min_sip_amount,
        if(isfinite(min_lumpsum_amount), min_lumpsum_amount, NULL) AS min_lumpsum_amount)
    FROM fund_master
),
funds AS (
    SELECT row_number() OVER (ORDER BY src_seq) AS fund_id, *
    FROM (SELECT * FROM master WHERE amfi_code IS NOT NULL
          QUALIFY src_seq = min(src_seq) OVER (PARTITION BY amfi_code))
),

typed_nav AS (
    SELECT src_seq, amfi_code,
           if(nav_date ~ ' *\d{4}-\d\d-\d\d *' AND trim(nav_date) > '0001',
              try_cast(nav_date AS DATE), NULL) AS nav_date,
           if(nav ~ ' *[+-]?[\d.]+([eE][+-]?\d+)? *' AND isfinite(try_cast(nav AS DOUBLE)),
              try_cast(nav AS DOUBLE), NULL) AS nav
    FROM nav_history
),
observations AS (
    SELECT * FROM typed_nav
    WHERE amfi_code IS NOT NULL AND nav_date IS NOT NULL AND nav > 0
    QUALIFY src_seq = min(src_seq) OVER (PARTITION BY amfi_code, nav_date)
),
lives AS (
    SELECT amfi_code, min(nav_date) AS first_date, max(nav_date) AS last_date,
           arg_max(nav, nav_date) AS last_nav
    FROM observations GROUP BY amfi_code
),
daily_nav AS (
    SELECT d.amfi_code, d.nav_date, o.nav, o.nav_date AS observed_date
    FROM (SELECT amfi_code,
                 unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS nav_date
          FROM lives) d
    ASOF JOIN observations o ON o.amfi_code = d.amfi_code AND d.nav_date >= o.nav_date
),
own_returns AS (
    SELECT amfi_code, nav_date, nav,
           nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1 AS r
    FROM observations
),
trading_days AS (SELECT DISTINCT nav_date FROM observations),
panel AS (
    SELECT d.amfi_code, d.nav_date,
           o.nav / lag(o.nav) OVER (PARTITION BY d.amfi_code ORDER BY d.nav_date) - 1 AS r
    FROM (SELECT amfi_code, nav_date FROM lives JOIN trading_days ON nav_date >= first_date) d
    ASOF JOIN observations o ON o.amfi_code = d.amfi_code AND d.nav_date >= o.nav_date
    QUALIFY r IS NOT NULL
),
closes AS (
    SELECT * FROM benchmark_indices
    WHERE index_name IS NOT NULL AND index_date IS NOT NULL
      AND close_value > 0 AND isfinite(close_value)
    QUALIFY src_seq = min(src_seq) OVER (PARTITION BY index_name, index_date)
),
aligned_indices AS (
    SELECT d.index_name, d.nav_date, c.close_value,
           c.close_value / lag(c.close_value) OVER (PARTITION BY d.index_name ORDER BY d.nav_date)
               - 1 AS index_return
    FROM (SELECT * FROM (SELECT DISTINCT index_name FROM closes), trading_days) d
    ASOF LEFT JOIN (SELECT * FROM closes WHERE index_date IN (FROM trading_days)) c
        ON c.index_name = d.index_name AND d.nav_date >= c.index_date
),
market AS (
    SELECT nav_date, index_return AS b FROM aligned_indices
    WHERE index_name = 'NIFTY100' AND index_return IS NOT NULL
),

growth AS (
    SELECT amfi_code,
           if(age >= 365.25, navs[1] / navs[least(365, len(navs))] - 1, NULL) AS cagr_1y,
           if(age >= 3 * 365.25, pow(navs[1] / navs[least(1095, len(navs))], 1 / 3) - 1, NULL)
               AS cagr_3y,
           if(age >= 5 * 365.25, pow(navs[1] / navs[least(1826, len(navs))], 1 / 5) - 1, NULL)
               AS cagr_5y
    FROM (SELECT amfi_code, max(nav_date) - min(nav_date) AS age,
                 list(nav ORDER BY nav_date DESC) AS navs
          FROM observations GROUP BY amfi_code)
),
trailing_growth AS (
    SELECT amfi_code, last_date AS as_of,
           last_nav / arg_max(nav, nav_date) FILTER (nav_date <= last_date - INTERVAL 1 YEAR) - 1
               AS return_1y,
           pow(last_nav / arg_max(nav, nav_date) FILTER (nav_date <= last_date - INTERVAL 3 YEAR),
               1 / 3) - 1 AS return_3y,
           pow(last_nav / arg_max(nav, nav_date) FILTER (nav_date <= last_date - INTERVAL 5 YEAR),
               1 / 5) - 1 AS return_5y
    FROM lives JOIN observations USING (amfi_code) GROUP BY amfi_code, last_date, last_nav
),
ratios AS (
    SELECT amfi_code, count(r) AS return_count, avg(r) * 252 AS mean_ann,
           stddev_samp(r) * sqrt(252) AS std_ann,
           (mean_ann - 0.065) / nullif(std_ann, 0) AS sharpe,
           (mean_ann - 0.065) / nullif(sqrt(252 * avg(if(r > 0, 0, r * r))), 0) AS sortino
    FROM lives LEFT JOIN panel USING (amfi_code) GROUP BY amfi_code
),
market_fit AS (
    SELECT amfi_code, count(b) AS pair_count,
           pair_count = (SELECT count(*) FROM market) AND min(b) < max(b) AS fitted,
           regr_intercept(r, b) * 252 AS alpha, regr_slope(r, b) AS beta,
           stddev_samp(r - b) * sqrt(252) AS tracking_error
    FROM lives LEFT JOIN (FROM panel JOIN market USING (nav_date)) USING (amfi_code)
    GROUP BY amfi_code
),
own_benchmark_fit AS (
    SELECT amfi_code, benchmark_name, count(b) AS pair_count,
           if(min(b) < max(b), regr_intercept(r, b) * 252, NULL) AS alpha,
           if(min(b) < max(b), regr_slope(r, b), NULL) AS beta,
           stddev_samp(r - b) * sqrt(252) AS tracking_error
    FROM (SELECT o.amfi_code, o.benchmark_name, r,
                 close_value / lag(close_value) OVER (PARTITION BY o.amfi_code ORDER BY nav_date)
                     - 1 AS b
          FROM (FROM own_returns JOIN funds USING (amfi_code)) o
          ASOF LEFT JOIN closes c ON c.index_name = o.benchmark_name AND o.nav_date >= c.index_date)
    GROUP BY amfi_code, benchmark_name
),
drawdowns AS (
    SELECT amfi_code, min(fall) AS max_drawdown
    FROM (SELECT amfi_code,
                 nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1 AS fall
          FROM observations)
    GROUP BY amfi_code
),
correlated_pairs AS (
    WITH returns AS (FROM own_returns JOIN funds USING (amfi_code) WHERE r IS NOT NULL)
    SELECT a.fund_house, a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS common_days,
           if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM returns a JOIN returns b
        ON a.fund_house = b.fund_house AND a.nav_date = b.nav_date AND a.amfi_code < b.amfi_code
    GROUP BY ALL
),

typed_performance AS (
    SELECT src_seq, amfi_code, scheme_name, fund_house, category, plan_type,
           if(COLUMNS('_pct$|_ratio$|^alpha|^beta') ~ ' *[+-]?[\d.]+([eE][+-]?\d+)? *'
                  AND isfinite(try_cast(COLUMNS('_pct$|_ratio$|^alpha|^beta') AS DOUBLE)),
              try_cast(COLUMNS('_pct$|_ratio$|^alpha|^beta') AS DOUBLE), NULL),
           if(isfinite(aum_crore), aum_crore, NULL) AS aum_crore, morningstar_rating, risk_grade
    FROM scheme_performance
),
clean_performance AS (
    SELECT *,
           1 - coalesce(abs(return_1yr_pct) <= 100 AND abs(return_3yr_pct) <= 100
                        AND abs(return_5yr_pct) <= 100, false)::INT AS anomaly_flag,
           1 - coalesce(expense_ratio_pct BETWEEN 0.1 AND 2.5, false)::INT AS expense_flag
    FROM typed_performance
),
ratings AS (
    SELECT p.* REPLACE (f.scheme_name AS scheme_name, f.category AS category), f.fund_id
    FROM clean_performance p JOIN funds f USING (amfi_code)
),
first_ratings AS (
    FROM typed_performance QUALIFY src_seq = min(src_seq) OVER (PARTITION BY amfi_code)
),
scorecard AS (
    WITH metrics AS (
        SELECT amfi_code, -cagr_3y AS cagr, -sharpe AS sharpe, if(fitted, -m.alpha, NULL) AS alpha,
               expense_ratio_pct AS expense, max_drawdown AS drawdown
        FROM growth JOIN ratios USING (amfi_code) JOIN market_fit m USING (amfi_code)
        JOIN drawdowns USING (amfi_code) LEFT JOIN first_ratings USING (amfi_code)
    ),
    ranks AS (
        SELECT amfi_code, criterion,
               rank() OVER (PARTITION BY criterion ORDER BY round(value, 9))
                   + (count(*) OVER (PARTITION BY criterion, round(value, 9)) - 1) / 2 AS place
        FROM metrics UNPIVOT (value FOR criterion IN (cagr, sharpe, alpha, expense, drawdown))
    )
    SELECT amfi_code,
           max(place) FILTER (criterion = 'cagr') AS rank_cagr,
           max(place) FILTER (criterion = 'sharpe') AS rank_sharpe,
           max(place) FILTER (criterion = 'alpha') AS rank_alpha,
           max(place) FILTER (criterion = 'expense') AS rank_expense,
           max(place) FILTER (criterion = 'drawdown') AS rank_drawdown,
           (30 * rank_cagr + 25 * rank_sharpe + 20 * rank_alpha + 15 * rank_expense
               + 10 * rank_drawdown) / 100 AS score,
           row_number() OVER (ORDER BY score DESC NULLS LAST, amfi_code) AS position
    FROM lives LEFT JOIN ranks USING (amfi_code) GROUP BY amfi_code
),

typed_transactions AS (
    SELECT src_seq, investor_id,
           if(transaction_date ~ ' *\d{4}-\d\d-\d\d *' AND trim(transaction_date) > '0001',
              try_cast(transaction_date AS DATE), NULL) AS transaction_date,
           amfi_code,
           CASE WHEN transaction_type IS NULL THEN NULL
                WHEN regexp_matches(lower(transaction_type), 'sip') THEN 'SIP'
                WHEN regexp_matches(lower(transaction_type), 'lump|one time|onet') THEN 'Lumpsum'
                WHEN regexp_matches(lower(transaction_type), 'red') THEN 'Redemption'
                ELSE 'Unknown' END AS transaction_type,
           if(amount_inr ~ ' *[+-]?[\d.]+([eE][+-]?\d+)? *'
                  AND isfinite(try_cast(amount_inr AS DOUBLE)),
              try_cast(amount_inr AS DOUBLE), NULL) AS amount_inr,
           CASE WHEN regexp_matches(lower(kyc_status), 'verify|verified') THEN 'Verified'
                WHEN regexp_matches(lower(kyc_status), 'pend') THEN 'Pending'
                WHEN regexp_matches(lower(kyc_status), 'rej|failed') THEN 'Rejected'
                ELSE 'Unknown' END AS kyc_status,
           state, city, city_tier, age_group, gender,
           if(isfinite(annual_income_lakh), annual_income_lakh, NULL) AS annual_income_lakh,
           payment_mode
    FROM investor_transactions
),
clean_transactions AS (
    FROM typed_transactions
    WHERE transaction_date IS NOT NULL AND transaction_type IS DISTINCT FROM 'Unknown'
      AND amount_inr > 0 AND amfi_code IS NOT NULL
),
ledger AS (
    SELECT t.*, f.fund_id, f.category, amount_inr::VARCHAR::DECIMAL(38, 9) AS rupees,
           date_trunc('month', transaction_date)::DATE AS month
    FROM clean_transactions t JOIN funds f USING (amfi_code)
),
sips AS (FROM ledger WHERE transaction_type = 'SIP'),
sip_investors AS (
    SELECT investor_id, count(*) AS sip_count, min(transaction_date) AS first_sip,
           max(transaction_date) AS last_sip,
           (last_sip - first_sip) / nullif(sip_count - 1, 0) AS avg_gap_days,
           CASE WHEN sip_count < 6 THEN 'NEW' WHEN avg_gap_days > 35 THEN 'AT_RISK'
                ELSE 'ACTIVE' END AS status
    FROM sips WHERE investor_id IS NOT NULL GROUP BY investor_id
),
priced AS (
    SELECT t.src_seq, investor_id, t.amfi_code, transaction_date, transaction_type, amount_inr,
           o.nav_date AS price_date, nav,
           CASE WHEN transaction_type = 'Redemption' THEN -amount_inr / nav
                WHEN transaction_type IS NOT NULL THEN amount_inr / nav END AS units
    FROM ledger t
    ASOF LEFT JOIN observations o ON o.amfi_code = t.amfi_code AND t.transaction_date >= o.nav_date
),
trades AS (FROM priced WHERE investor_id IS NOT NULL AND units IS NOT NULL),
positions AS (
    SELECT investor_id, amfi_code, sum(if(units > 0, amount_inr, 0)) AS invested,
           sum(if(units < 0, amount_inr, 0)) AS redeemed, round(sum(units), 6) AS net_units,
           last_date AS price_date, greatest(net_units, 0) * last_nav AS market_value
    FROM trades JOIN lives USING (amfi_code) GROUP BY investor_id, amfi_code, last_date, last_nav
),

aum_reports AS (
    SELECT * REPLACE (if(isfinite(aum_crore), aum_crore, NULL) AS aum_crore)
    FROM aum_by_fund_house WHERE aum_date IS NOT NULL AND num_schemes IS NOT NULL
),
dates AS (
    SELECT row_number() OVER (ORDER BY date) AS date_id, date
    FROM (SELECT nav_date AS date FROM daily_nav
          UNION SELECT transaction_date FROM clean_transactions
          UNION SELECT aum_date FROM aum_by_fund_house WHERE aum_date IS NOT NULL)
),
holdings AS (
    SELECT amfi_code, security_id, weight, coalesce(sector, 'Unclassified') AS sector_name
    FROM (FROM portfolio_holdings
          WHERE amfi_code IS NOT NULL AND security_id IS NOT NULL
            AND weight > 0 AND isfinite(weight)
          QUALIFY portfolio_date = max(portfolio_date) OVER (PARTITION BY amfi_code))
    QUALIFY row_number() OVER (PARTITION BY amfi_code, security_id
                               ORDER BY weight DESC, sector_name) = 1
),
inflows AS (
    SELECT category, try_cast(trim(inflow_month) || '-01' AS DATE) AS month,
           if(isfinite(net_inflow), net_inflow, NULL) AS net_inflow
    FROM category_inflows
    WHERE inflow_month ~ ' *\d{4}-\d\d *' AND year(month) > 0 AND category IS NOT NULL
),

responses AS (
    SELECT *,
           if(json_type(body, '$.data') = 'ARRAY', json_extract(body, '$.data[*]'), NULL) AS records
    FROM (SELECT fetch_id, amfi_code, fetched_at,
                 if(http_status < 400 AND json_valid(payload) AND regexp_matches(payload, '^\s*\{'),
                    payload, NULL) AS body
          FROM nav_payloads)
),
quotes AS (
    SELECT fetch_id, position::INT AS position, amfi_code, fetched_at,
           if((record ->> 'date') ~ ' *\d\d-\d\d-\d{4} *',
              try_strptime(trim(record ->> 'date'), '%d-%m-%Y')::DATE, NULL) AS nav_date,
           if((record ->> 'nav') ~ ' *[+-]?[\d.]+([eE][+-]?\d+)? *'
                  AND isfinite(try_cast(record ->> 'nav' AS DOUBLE)),
              try_cast(record ->> 'nav' AS DOUBLE), NULL) AS nav
    FROM (SELECT fetch_id, amfi_code, fetched_at, unnest(records) AS record,
                 generate_subscripts(records, 1) AS position
          FROM responses)
)
