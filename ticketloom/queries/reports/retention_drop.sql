-- uses: retention_wide
SELECT cohort_month, M0 AS m0_pct, M6 AS m6_pct, round(M0 - M6, 1) AS drop_pp
FROM retention_wide
WHERE M0 IS NOT NULL AND M6 IS NOT NULL
