SELECT amfi_code, pair_count, if(fitted, alpha, NULL) AS alpha, if(fitted, beta, NULL) AS beta
FROM market_fit
