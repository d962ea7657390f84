-- uses: resolution_quality
SELECT row_number() OVER (ORDER BY breach_rate_pct DESC, cohort_month) AS place,
       cohort_month, breach_rate_pct, avg_hrs
FROM resolution_quality
WHERE breach_rate_pct IS NOT NULL
QUALIFY place <= 3
