-- uses: clean_incidents
SELECT count(*) AS clean_rows,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT cohort_month) AS cohorts,
       min(incident_month) AS first_month,
       max(incident_month) AS last_month
FROM clean_incidents
