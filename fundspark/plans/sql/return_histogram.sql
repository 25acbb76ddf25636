SELECT amfi_code, if(hi = lo, 1, least(floor((r - lo) / (hi - lo) * 100) + 1, 100))::INT AS bin,
       round(lo + (bin - 1) * (hi - lo) / 100, 12) AS bin_low,
       round(lo + bin * (hi - lo) / 100, 12) AS bin_high, count(*) AS return_count
FROM panel JOIN (SELECT amfi_code, min(r) AS lo, max(r) AS hi FROM panel GROUP BY ALL)
    USING (amfi_code)
GROUP BY ALL
