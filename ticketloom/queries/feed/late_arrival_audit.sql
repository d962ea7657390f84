-- uses: feed_messages
WITH clocked AS (
    SELECT *, max(updated_at) OVER (ORDER BY feed_seq) AS newest,
           opened_at < date_trunc('month', batch_date) AS is_backdated
    FROM feed_messages
)
SELECT batch_date,
       (SELECT count(*) FROM incident_feed WHERE batch_date = clocked.batch_date) AS delivered,
       count(*) AS messages,
       count(*) FILTER (updated_at IS NULL) AS untimed,
       count(*) FILTER (updated_at < newest - INTERVAL 24 HOUR) AS late,
       count(*) FILTER (is_backdated) AS backdated,
       count(DISTINCT incident_month) FILTER (is_backdated) AS months_touched
FROM clocked
GROUP BY 1
