-- uses: resolution_quality
WITH cohorts AS (
    SELECT *, total_resolved AS n, least(sla_breaches / n, 1) AS p, 1.96::DOUBLE AS z,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM resolution_quality
    WHERE total_resolved > 0
)
SELECT cohort_month, total_resolved, breach_rate_pct,
       round(100 * (p + z * z / (2 * n) - margin) / (1 + z * z / n), 12) AS low_pct,
       round(100 * (p + z * z / (2 * n) + margin) / (1 + z * z / n), 12) AS high_pct,
       100 * sum(p * n) OVER () / sum(n) OVER () AS overall_pct,
       CASE
           WHEN overall_pct < low_pct THEN 'above'
           WHEN overall_pct > high_pct THEN 'below'
           ELSE 'typical'
       END AS standing
FROM cohorts
