-- uses: clean_table, cohort_members
SELECT count(*) AS clean_rows,
       (SELECT count(DISTINCT user_id) FROM cohort_members) AS unique_users,
       (SELECT count(DISTINCT cohort_month) FROM cohort_members) AS cohorts,
       min(opened_at) AS earliest,
       max(opened_at) AS latest
FROM clean_table
