WITH followed AS (
    SELECT fetch_id, body, records,
           amfi_code > min(amfi_code) OVER () AND count(records) OVER earlier > 0 AS skipped,
           min(fetch_id) FILTER (records IS NOT NULL) OVER later AS recovered_by
    FROM responses
    WINDOW earlier AS (PARTITION BY amfi_code ORDER BY fetch_id),
           later AS (PARTITION BY amfi_code ORDER BY fetch_id DESC)
)
SELECT fetch_id, amfi_code, http_status, if(body IS NULL, 'error', 'no_data') AS status,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN coalesce(payload, '') = '' THEN 'empty_payload'
            WHEN body IS NULL THEN 'malformed_payload'
            ELSE 'no_data_array' END AS reason,
       CASE reason WHEN 'timeout' THEN 'No answer came'
                   WHEN 'http_error' THEN 'HTTP status ' || http_status
                   WHEN 'empty_payload' THEN 'The answer has no content'
                   WHEN 'no_data_array' THEN 'The object has no array named data'
                   ELSE 'No JSON object: ' || length(payload) || ' characters that end with '
                            || right(payload, 60) END AS detail,
       recovered_by
FROM followed JOIN nav_payloads USING (fetch_id)
WHERE records IS NULL AND NOT skipped
