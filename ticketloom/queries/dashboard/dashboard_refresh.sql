-- uses: monthly_trend, resolution_quality, retention_long, retention_wide
SELECT sum(t.total_incidents)::BIGINT AS total_incidents,
       coalesce(100 * sum(sla_breached_count) / nullif(sum(t.total_incidents), 0), 0)
           AS overall_breach_rate,
       avg(breach_rate_pct) AS avg_breach_rate,
       avg(avg_resolution_hrs) AS avg_monthly_resolution_hrs,
       sum(active_users)::BIGINT AS total_active_users,
       (SELECT avg(avg_hrs) FROM resolution_quality) AS avg_cohort_resolution_hrs,
       (SELECT sum(cohort_size)::BIGINT FROM retention_wide) AS total_users,
       (SELECT count(*) FROM retention_wide) AS cohorts,
       (SELECT avg(retention_pct) FROM retention_long) AS avg_retention_pct
FROM monthly_trend t
