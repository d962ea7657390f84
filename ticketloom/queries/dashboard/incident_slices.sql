-- uses: view_rows
SELECT view_id, incident_id, user_id, cohort_month, opened_at, priority, state, category, location,
       sla_breached, resolution_hrs_calc
FROM view_rows
