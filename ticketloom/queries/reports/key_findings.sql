-- uses: retention_wide, retention_drop, monthly_trend, resolution_quality
WITH findings(finding, direction) AS (
    VALUES ('avg_m6_retention', 1), ('worst_m6_drop', -1), ('best_m6_retention', -1),
           ('peak_month', -1), ('avg_breach_rate', 1), ('highest_breach_cohort', -1),
           ('fastest_cohort', 1)
), candidates(finding, subject, figure) AS (
    SELECT 'avg_m6_retention', NULL, avg(M6) FROM retention_wide
    UNION ALL SELECT 'worst_m6_drop', cohort_month, drop_pp FROM retention_drop
    UNION ALL SELECT 'best_m6_retention', cohort_month, M6 FROM retention_wide
    UNION ALL SELECT 'peak_month', incident_month, total_incidents FROM monthly_trend
    UNION ALL SELECT 'avg_breach_rate', NULL, avg(breach_rate_pct) FROM monthly_trend
    UNION ALL SELECT 'highest_breach_cohort', cohort_month, breach_rate_pct FROM resolution_quality
    UNION ALL SELECT 'fastest_cohort', cohort_month, avg_hrs FROM resolution_quality
)
SELECT DISTINCT ON (finding) finding, subject, figure
FROM findings LEFT JOIN (SELECT * FROM candidates WHERE figure IS NOT NULL) USING (finding)
ORDER BY direction * figure, subject
