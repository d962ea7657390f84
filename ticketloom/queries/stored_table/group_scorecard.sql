-- uses: stored_facts
SELECT incident_month, assignment_group, count(*) AS resolved,
       avg(calc_resolution_hrs) AS avg_hrs,
       100 * sum(breach) / resolved AS breach_rate_pct,
       100 * count(*) FILTER (reopen_count > 0) / resolved AS reopen_rate_pct,
       rank() OVER (PARTITION BY incident_month ORDER BY breach_rate_pct DESC) AS breach_rank
FROM stored_facts
WHERE is_timed_resolution AND incident_month IS NOT NULL
GROUP BY 1, 2
