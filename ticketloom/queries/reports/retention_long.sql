-- uses: clean_incidents
SELECT *, round_even(1000 * active_users / nullif(cohort_size, 0), 0) / 10 AS retention_pct
FROM (
    SELECT cohort_month, months_since_onboard, count(DISTINCT user_id) AS active_users,
           (SELECT count(DISTINCT user_id) FROM clean_incidents
            WHERE cohort_month = cell.cohort_month) AS cohort_size
    FROM clean_incidents cell
    WHERE cohort_month IS NOT NULL AND months_since_onboard BETWEEN 0 AND 11
    GROUP BY 1, 2
)
