-- uses: dated_activity
WITH seen AS (SELECT DISTINCT user_id, opened_at::DATE AS seen_on FROM dated_activity)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (seen_on = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (seen_on > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT seen_on AS activity_date FROM seen)
JOIN seen ON seen_on BETWEEN activity_date - 29 AND activity_date
GROUP BY 1
