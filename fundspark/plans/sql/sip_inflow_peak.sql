SELECT month AS inflow_month, inflow AS sip_inflow,
       coalesce(inflow = max(inflow) OVER (), false) AS is_peak
FROM (SELECT try_cast(trim(inflow_month) || '-01' AS DATE) AS month,
             if(isfinite(sip_inflow), sip_inflow, NULL) AS inflow
      FROM monthly_sip_inflows
      WHERE inflow_month ~ ' *\d{4}-\d\d *' AND year(month) > 0)
