-- uses: cohort_members
SELECT cohort_month, count(user_id) AS cohort_size FROM cohort_members GROUP BY 1
