-- uses: clean_incidents
WITH members AS (
    SELECT try_strptime(cohort_month, '%Y-%m') AS cohort, list(months_since_onboard) AS periods,
           unnest(range(12)) AS month_number
    FROM clean_incidents
    WHERE user_id IS NOT NULL AND cohort_month SIMILAR TO '\d{4}-\d\d' AND cohort_month >= '0001'
    GROUP BY cohort_month, user_id
)
SELECT month_number, count(*) AS eligible_users,
       count(*) FILTER (list_contains(periods, month_number)) AS active_users,
       100 * active_users / eligible_users AS retention_pct
FROM members
WHERE cohort + to_months(month_number::INTEGER) <= (SELECT max(opened_at) FROM clean_incidents)
GROUP BY 1
