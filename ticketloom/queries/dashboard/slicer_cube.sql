-- uses: clean_incidents
SELECT concat_ws(',', if(grouping(cohort_month) = 0, 'cohort_month', NULL),
                 if(grouping(incident_month) = 0, 'incident_month', NULL),
                 if(grouping(priority) = 0, 'priority', NULL),
                 if(grouping(category) = 0, 'category', NULL)) AS grouped_by,
       cohort_month, incident_month, priority, category,
       count(*) AS incidents,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (sla_breached = 'Yes') AS breaches,
       avg(resolution_hrs_calc) AS avg_hrs
FROM clean_incidents
GROUP BY CUBE (cohort_month, incident_month, priority, category)
HAVING incidents > 0
