SELECT coalesce(sum(copies), 0)::BIGINT AS total_rows,
       count(incident_id) AS unique_incident_ids,
       total_rows - unique_incident_ids AS duplicates
FROM (SELECT incident_id, count(*) AS copies FROM incidents_raw GROUP BY 1)
