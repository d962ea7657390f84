-- uses: cohort_members
SELECT cohort_month, user_id, incidents AS incident_count,
       rank() OVER (PARTITION BY cohort_month ORDER BY incidents DESC) AS rank_in_cohort
FROM cohort_members
QUALIFY rank_in_cohort <= 3
