-- uses: cohort_members
SELECT cohort_month,
       count(user_id) FILTER (list_contains(periods, 0)) AS m0_users,
       count(user_id) FILTER (list_contains(periods, 6)) AS m6_users,
       round(1000 * m6_users / m0_users) / 10 AS retention_at_m6_pct,
       m0_users - m6_users AS users_lost_by_m6
FROM cohort_members
GROUP BY 1
HAVING m0_users > 0
