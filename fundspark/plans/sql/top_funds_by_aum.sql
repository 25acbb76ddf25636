SELECT row_number() OVER (ORDER BY aum_crore DESC NULLS LAST, scheme_name NULLS FIRST)::INT
           AS position,
       scheme_name, aum_crore
FROM ratings QUALIFY position <= 5
