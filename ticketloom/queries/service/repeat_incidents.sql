-- uses: clean_incidents
SELECT i.incident_id, i.user_id,
       last(p.incident_id ORDER BY p.opened_at, p.incident_id) AS previous_incident_id,
       min(date_diff('second', p.opened_at, i.opened_at)) AS gap_seconds,
       count(*) AS recent_count
FROM clean_incidents i JOIN clean_incidents p
    ON p.user_id = i.user_id AND lower(p.category) = lower(i.category)
    AND p.opened_at BETWEEN i.opened_at - INTERVAL 168 HOUR AND i.opened_at
WHERE i.incident_id IS NOT NULL AND p.incident_id IS NOT NULL
  AND (p.opened_at < i.opened_at OR p.incident_id < i.incident_id)
GROUP BY 1, 2
