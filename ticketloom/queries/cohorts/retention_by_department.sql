-- uses: clean_incidents
WITH described AS (
    SELECT coalesce(department, 'Unknown') AS department,
           cohort_month, months_since_onboard, user_id
    FROM clean_incidents LEFT JOIN user_roster USING (user_id)
    WHERE cohort_month IS NOT NULL AND user_id IS NOT NULL
), sizes AS (
    SELECT department, cohort_month, count(DISTINCT user_id) AS cohort_size
    FROM described
    GROUP BY 1, 2
)
SELECT department, cohort_month, months_since_onboard, count(DISTINCT user_id) AS active_users,
       cohort_size, round_even(1000 * active_users / cohort_size, 0) / 10 AS retention_pct
FROM described JOIN sizes USING (department, cohort_month)
WHERE months_since_onboard BETWEEN 0 AND 11
GROUP BY 1, 2, 3, cohort_size
