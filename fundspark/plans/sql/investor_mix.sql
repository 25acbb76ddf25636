SELECT attribute, label, count(*) AS row_count,
       row_count / sum(row_count) OVER (PARTITION BY attribute) AS share
FROM ledger UNPIVOT (label FOR attribute IN (age_group, gender, city_tier))
GROUP BY attribute, label
