-- uses: clean_incidents
WITH members AS (
    SELECT cohort_month, list(DISTINCT months_since_onboard) AS periods,
           unnest(range(12)) AS month_number
    FROM clean_incidents
    WHERE cohort_month IS NOT NULL AND user_id IS NOT NULL
    GROUP BY cohort_month, user_id
)
SELECT cohort_month, month_number, count(*) AS cohort_size,
       count(*) FILTER (list_max(periods) >= month_number) AS retained_users,
       count(*) FILTER (list_has_all(periods, range(month_number + 1))) AS unbroken_users,
       100 * retained_users / cohort_size AS retained_pct
FROM members
GROUP BY 1, 2
