-- uses: resolved_incidents
SELECT incident_month, i.priority,
       CASE
           WHEN target_hrs IS NULL THEN 'no_target'
           WHEN sla_breached IS NULL THEN 'unflagged'
           WHEN sla_breached = 'No' AND resolution_hrs_calc > target_hrs THEN 'missed_breach'
           WHEN sla_breached = 'Yes' AND resolution_hrs_calc <= target_hrs THEN 'false_breach'
           ELSE 'agrees'
       END AS verdict,
       count(*) AS incidents
FROM resolved_incidents i
ASOF LEFT JOIN sla_targets t ON t.priority = i.priority AND i.opened_at::DATE >= t.valid_from
GROUP BY 1, 2, 3
