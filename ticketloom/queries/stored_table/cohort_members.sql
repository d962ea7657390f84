-- Each cohort and user of the clean table with their periods and number of incidents.
-- uses: clean_table
SELECT cohort_month, user_id, list(DISTINCT months_since_onboard) AS periods, count(*) AS incidents
FROM clean_table
GROUP BY 1, 2
