-- uses: clean_incidents
WITH spans AS (
    SELECT priority, opened_at, state IN ('Resolved', 'Closed') AS is_event,
           if(is_event, resolved_at, (SELECT max(opened_at) FROM clean_incidents)) AS ended_at
    FROM clean_incidents
    WHERE opened_at IS NOT NULL AND state <> 'Unknown'
), durations AS (
    SELECT priority, is_event,
           greatest(ceil(epoch(ended_at - opened_at) / 3600), 0)::BIGINT AS elapsed_hrs,
           count(*) OVER (PARTITION BY priority ORDER BY elapsed_hrs DESC) AS at_risk
    FROM spans
    WHERE ended_at IS NOT NULL
)
SELECT priority, elapsed_hrs, at_risk, count(*) AS resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY priority ORDER BY elapsed_hrs)
           AS unresolved_share
FROM durations
WHERE is_event
GROUP BY 1, 2, 3
