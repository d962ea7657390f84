-- uses: state_history
SELECT assignment_group, state, count(*) AS stretches, count(DISTINCT incident_id) AS incidents,
       sum(date_sub('second', valid_from, valid_to)) / 3600 AS total_hrs,
       total_hrs / incidents AS hrs_per_incident
FROM state_history
WHERE valid_to IS NOT NULL AND state IN ('New', 'In Progress', 'On Hold')
GROUP BY 1, 2
