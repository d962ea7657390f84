-- uses: resolved_incidents
WITH points AS (
    SELECT unnest([priority, 'All']) AS priority, 12 * year(opened_at) + month(opened_at) AS x,
           resolution_hrs_calc, if(sla_breached = 'Yes', 100, 0) AS breach
    FROM resolved_incidents
)
SELECT priority, count(*) AS resolved, count(DISTINCT x) AS months,
       if(min(x) < max(x), regr_slope(resolution_hrs_calc, x), NULL) AS hours_per_month,
       if(min(x) < max(x), regr_slope(breach, x), NULL) AS breach_pp_per_month
FROM points
GROUP BY 1
