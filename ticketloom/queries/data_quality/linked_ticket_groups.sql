-- uses: tidy_rows
WITH RECURSIVE pairs AS (
    SELECT DISTINCT incident_id, number FROM tidy_rows
    WHERE incident_id IS NOT NULL AND number IS NOT NULL
), reached(incident_id, origin) AS (
    SELECT incident_id, min(incident_id) OVER (PARTITION BY number) FROM pairs
    UNION
    SELECT incident_id, origin
    FROM (SELECT DISTINCT number, origin FROM reached JOIN pairs USING (incident_id))
    JOIN pairs USING (number)
)
SELECT incident_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY 1
QUALIFY group_size > 1
