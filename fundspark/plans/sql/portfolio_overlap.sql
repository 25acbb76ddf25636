WITH held AS (FROM holdings JOIN funds USING (amfi_code))
SELECT a.fund_house, a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS common_securities,
       sum(least(a.weight, b.weight)) AS overlap_pct
FROM held a JOIN held b
    ON a.fund_house = b.fund_house AND a.security_id = b.security_id AND a.amfi_code < b.amfi_code
GROUP BY ALL
