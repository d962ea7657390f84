-- uses: dated_activity
WITH firsts AS (
    SELECT DISTINCT ON (user_id) * FROM dated_activity ORDER BY opened_at, ingest_seq
), eligible AS (
    SELECT *, month_start + to_months(month_number::INTEGER) AS target
    FROM (SELECT *, unnest(range(1, 12)) AS month_number FROM firsts)
    WHERE target <= (SELECT max(month_start) FROM dated_activity)
)
SELECT e.priority AS first_priority, coalesce(e.sla_breached, 'Unknown') AS first_breached,
       month_number, count(DISTINCT e.user_id) AS eligible_users,
       count(DISTINCT a.user_id) AS active_users,
       100 * active_users / eligible_users AS retention_pct
FROM eligible e LEFT JOIN dated_activity a ON a.user_id = e.user_id AND a.month_start = e.target
GROUP BY 1, 2, 3
