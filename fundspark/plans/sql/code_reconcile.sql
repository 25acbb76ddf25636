WITH codes AS (
    SELECT coalesce(f.amfi_code, n.amfi_code)::VARCHAR AS code,
           n.amfi_code IS NULL AS missing, f.amfi_code IS NULL AS extra
    FROM funds f
    FULL JOIN (SELECT DISTINCT amfi_code FROM nav_history WHERE amfi_code IS NOT NULL) n
        ON f.amfi_code = n.amfi_code
)
SELECT count(*) FILTER (NOT missing AND NOT extra) AS matched,
       count(*) FILTER (missing) AS missing_in_nav_count,
       count(*) FILTER (extra) AS extra_in_nav_count,
       coalesce(list(code ORDER BY code) FILTER (missing), [])[:10] AS missing_sample,
       coalesce(list(code ORDER BY code) FILTER (extra), [])[:10] AS extra_sample
FROM codes
