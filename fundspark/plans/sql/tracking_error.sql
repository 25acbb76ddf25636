SELECT amfi_code, pair_count, tracking_error, position <= 5 AS top_five
FROM market_fit JOIN scorecard USING (amfi_code)
