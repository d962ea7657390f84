-- uses: dated_activity
WITH active AS (
    SELECT DISTINCT user_id, month_start,
           min(month_start) OVER (PARTITION BY user_id) AS first_month
    FROM dated_activity
), moves AS (
    SELECT month_start, first_month, was_active
    FROM active FULL JOIN (
        SELECT user_id, month_start + INTERVAL 1 MONTH AS month_start, true AS was_active
        FROM active
    ) USING (user_id, month_start)
), calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
               AS month_start
    FROM active
)
SELECT strftime(month_start, '%Y-%m') AS incident_month,
       count(first_month) AS active_users,
       count(*) FILTER (first_month = month_start) AS new_users,
       count(first_month) FILTER (was_active) AS retained_users,
       count(*) FILTER (first_month < month_start AND was_active IS NULL) AS returning_users,
       count(*) FILTER (first_month IS NULL AND was_active) AS lapsed_users
FROM calendar LEFT JOIN moves USING (month_start)
GROUP BY 1
