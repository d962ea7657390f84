-- Clean incidents that are done and have hours.
-- uses: clean_incidents
SELECT * FROM clean_incidents
WHERE resolution_hrs_calc IS NOT NULL AND state IN ('Resolved', 'Closed')
