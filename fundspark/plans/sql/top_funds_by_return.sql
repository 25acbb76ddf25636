SELECT row_number() OVER (ORDER BY return_3yr_pct DESC NULLS LAST, scheme_name NULLS FIRST)::INT
           AS position,
       scheme_name, return_3yr_pct
FROM ratings QUALIFY position <= 5
