-- uses: feed_messages
WITH gaps AS (
    SELECT user_id, incident_id, opened_at,
           opened_at > lag(opened_at) OVER (PARTITION BY user_id ORDER BY opened_at)
               + INTERVAL 30 MINUTE AS after_gap
    FROM feed_messages
    WHERE user_id IS NOT NULL AND incident_id IS NOT NULL AND opened_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY opened_at) AS burst
    FROM gaps
)
SELECT user_id, min(opened_at) AS burst_start, max(opened_at) AS burst_end,
       count(DISTINCT incident_id) AS incidents
FROM numbered
GROUP BY user_id, burst
HAVING incidents >= 3
