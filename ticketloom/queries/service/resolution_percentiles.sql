-- uses: resolved_incidents
SELECT cohort_month, count(*) AS resolved,
       quantile_cont(resolution_hrs_calc, 0.5) AS p50_hrs,
       quantile_cont(resolution_hrs_calc, 0.9) AS p90_hrs,
       quantile_cont(resolution_hrs_calc, 0.99) AS p99_hrs
FROM resolved_incidents
WHERE cohort_month IS NOT NULL
GROUP BY 1
