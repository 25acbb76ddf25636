WITH versions AS (
    SELECT *, row(*COLUMNS(* EXCLUDE src_seq)) AS content FROM master WHERE amfi_code IS NOT NULL
),
changes AS (
    SELECT *, content IS DISTINCT FROM lag(content, 1, content)
                  OVER (PARTITION BY amfi_code ORDER BY src_seq) AS changed
    FROM versions
)
SELECT fund_id, amfi_code, c.scheme_name, c.fund_house, c.expense_ratio_pct, c.fund_manager,
       c.risk_category AS risk_grade, c.src_seq AS last_src_seq,
       count(*) FILTER (changed) OVER (PARTITION BY amfi_code) AS change_count
FROM changes c JOIN funds USING (amfi_code)
QUALIFY c.src_seq = max(c.src_seq) OVER (PARTITION BY amfi_code)
