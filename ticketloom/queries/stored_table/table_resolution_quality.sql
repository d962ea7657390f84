-- uses: stored_facts
SELECT cohort_month, count(*) AS total_resolved,
       round(sum(billionths) / (1e8 * count(*))) / 10 AS avg_resolution_hrs,
       round(min(billionths) / 1e8) / 10 AS min_hrs,
       round(max(billionths) / 1e8) / 10 AS max_hrs,
       sum(breach)::BIGINT AS breaches,
       round(1000 * breaches / total_resolved) / 10 AS breach_rate_pct
FROM stored_facts
WHERE is_timed_resolution
GROUP BY 1
