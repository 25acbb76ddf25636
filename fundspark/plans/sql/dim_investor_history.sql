WITH profiles AS (
    SELECT investor_id, transaction_date, count(*) OVER same_day AS day_count,
           [last(state IGNORE NULLS) OVER so_far, last(city IGNORE NULLS) OVER so_far,
            last(city_tier IGNORE NULLS) OVER so_far, last(age_group IGNORE NULLS) OVER so_far,
            last(gender IGNORE NULLS) OVER so_far,
            last(nullif(kyc_status, 'Unknown') IGNORE NULLS) OVER so_far] AS profile
    FROM ledger WHERE investor_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY investor_id ORDER BY transaction_date, src_seq),
           same_day AS (PARTITION BY investor_id, transaction_date)
    QUALIFY src_seq = max(src_seq) OVER same_day
),
runs AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY investor_id ORDER BY transaction_date))::INT
                  AS version_no
    FROM (SELECT *, profile IS DISTINCT FROM
                        lag(profile) OVER (PARTITION BY investor_id ORDER BY transaction_date)
                        AS changed
          FROM profiles)
)
SELECT investor_id, version_no, min(transaction_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY investor_id ORDER BY version_no) AS valid_to,
       profile[1] AS state, profile[2] AS city, profile[3] AS city_tier, profile[4] AS age_group,
       profile[5] AS gender, profile[6] AS kyc_status, sum(day_count)::BIGINT AS tx_count
FROM runs GROUP BY investor_id, version_no, profile
