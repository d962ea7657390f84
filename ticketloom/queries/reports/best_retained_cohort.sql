-- uses: retention_drop
SELECT * FROM retention_drop ORDER BY drop_pp, cohort_month LIMIT 1
