WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([code_a, code_b]) AS here, unnest([code_b, code_a]) AS there
    FROM correlated_pairs WHERE common_days >= 60 AND correlation >= 0.9
),
reachable(amfi_code, other) AS (
    SELECT amfi_code, amfi_code FROM funds
    UNION
    SELECT amfi_code, there FROM reachable JOIN links ON here = other
)
SELECT amfi_code, min(other) AS group_code, count(*) AS group_size FROM reachable GROUP BY amfi_code
