-- uses: feed_messages
SELECT time_bucket(INTERVAL 6 HOUR, updated_at) - to_hours(hours_back) AS window_start, priority,
       count(DISTINCT incident_id) AS incidents,
       count(DISTINCT incident_id) FILTER (sla_breached = 'Yes') AS breached,
       100 * breached / incidents AS breach_rate_pct
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM feed_messages)
WHERE updated_at IS NOT NULL AND incident_id IS NOT NULL
GROUP BY 1, 2
