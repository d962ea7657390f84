-- uses: dated_activity
WITH weeks AS (
    SELECT user_id, date_trunc('week', opened_at)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM dated_activity
)
SELECT cohort_week, (monday - cohort_week) // 7 AS week_number,
       count(DISTINCT user_id) AS active_users,
       max(active_users) OVER (PARTITION BY cohort_week) AS cohort_size,
       100 * active_users / cohort_size AS retention_pct
FROM weeks
GROUP BY 1, 2
