-- uses: clean_incidents
WITH expected AS (
    SELECT user_id, strftime(onboarded_on, '%Y-%m') AS cohort_month, month_number,
           date_trunc('month', onboarded_on) + to_months(month_number::INTEGER) AS month_start,
           month_start <= (SELECT max(opened_at) FROM clean_incidents) AS observed
    FROM (SELECT *, unnest(range(12)) AS month_number FROM user_roster)
    WHERE onboarded_on IS NOT NULL
)
SELECT e.cohort_month, month_number, count(DISTINCT e.user_id) AS onboarded_users,
       if(observed, count(DISTINCT c.user_id), NULL) AS active_users,
       100 * active_users / onboarded_users AS retention_pct
FROM expected e
LEFT JOIN clean_incidents c
    ON c.user_id = e.user_id AND date_trunc('month', opened_at) = month_start
GROUP BY 1, 2, observed
