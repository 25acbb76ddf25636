SELECT scheme_name, return_3yr_pct, std_dev_ann_pct, aum_crore, aum_crore / 100 AS size FROM ratings
