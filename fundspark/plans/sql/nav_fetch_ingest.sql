WITH statuses AS (
    SELECT *,
           CASE WHEN amfi_code > min(amfi_code) OVER ()
                     AND fetch_id > min(fetch_id) FILTER (records IS NOT NULL)
                                        OVER (PARTITION BY amfi_code) THEN 'exists'
                WHEN body IS NULL THEN 'error'
                WHEN records IS NULL THEN 'no_data'
                ELSE 'saved' END AS status
    FROM responses
)
SELECT fetch_id, amfi_code, status, if(status = 'saved', len(records), NULL) AS row_count,
       fetch_id IS NOT DISTINCT FROM
           max(fetch_id) FILTER (status = 'saved') OVER (PARTITION BY amfi_code) AS in_store
FROM statuses
