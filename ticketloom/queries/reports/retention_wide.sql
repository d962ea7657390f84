-- uses: retention_long
SELECT cohort_month, M0, M1, M2, M3, M4, M5, M6, M7, M8, M9, M10, M11, cohort_size
FROM (
    SELECT cohort_month, cohort_size, 'M' || months_since_onboard AS period, retention_pct
    FROM retention_long
    WHERE retention_pct IS NOT NULL
) PIVOT (
    max(retention_pct)
    FOR period IN ('M0', 'M1', 'M2', 'M3', 'M4', 'M5', 'M6', 'M7', 'M8', 'M9', 'M10', 'M11')
)
