-- uses: cohort_members, cohort_sizes
SELECT cohort_month, cohort_size, month_number, count(user_id) AS active_users,
       round(1000 * active_users / nullif(cohort_size, 0)) / 10 AS retention_pct
FROM (SELECT cohort_month, user_id, unnest(periods) AS month_number FROM cohort_members)
JOIN cohort_sizes USING (cohort_month)
WHERE month_number BETWEEN 0 AND 11
GROUP BY 1, 2, 3
