-- uses: resolved_incidents
SELECT cohort_month,
       count(incident_id) AS total_resolved,
       round_even(sum(hundredths) / (10 * count(*)), 0) / 10 AS avg_hrs,
       round_even(min(hundredths) / 10, 0) / 10 AS min_hrs,
       round_even(max(hundredths) / 10, 0) / 10 AS max_hrs,
       count(*) FILTER (sla_breached = 'Yes') AS sla_breaches,
       round_even(1000 * sla_breaches / nullif(total_resolved, 0), 0) / 10 AS breach_rate_pct
FROM (SELECT *, round(resolution_hrs_calc * 100) AS hundredths FROM resolved_incidents)
WHERE cohort_month IS NOT NULL
GROUP BY 1
