SELECT amfi_code, nav_date, nav, fetch_id FROM quotes WHERE nav_date IS NOT NULL AND nav > 0
QUALIFY row_number() OVER (PARTITION BY amfi_code
                           ORDER BY nav_date DESC, fetched_at DESC, fetch_id DESC, position) = 1
