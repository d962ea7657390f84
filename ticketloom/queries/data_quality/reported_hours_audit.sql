-- uses: clean_incidents
WITH compared AS (
    SELECT incident_month, resolution_hrs_calc AS computed,
           if(resolution_hrs SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?',
              try_cast(resolution_hrs AS DOUBLE), NULL) AS reported,
           round(abs(reported - computed), 6) AS gap,
           TIME '00:00:00' IN (opened_at::TIME, resolved_at::TIME) AS at_midnight
    FROM clean_incidents
    WHERE state IN ('Resolved', 'Closed')
)
SELECT incident_month,
       CASE
           WHEN gap <= 0.1 THEN 'agrees'
           WHEN gap < 24 AND at_midnight THEN 'time_missing'
           WHEN gap IS NOT NULL THEN 'disagrees'
           WHEN computed IS NOT NULL THEN 'dates_only'
           WHEN reported IS NOT NULL THEN 'reported_only'
           ELSE 'neither'
       END AS verdict,
       count(*) AS incidents,
       count(*) FILTER (computed < 0) AS negative_durations
FROM compared
GROUP BY 1, 2
