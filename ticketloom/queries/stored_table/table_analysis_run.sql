-- uses: cohort_sizes, table_retention, retention_checkpoint, monthly_volume
-- uses: table_resolution_quality, top_users, rolling_breach_rate
SELECT analysis, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'cohort_sizes', count(*), sum(cohort_size) FROM cohort_sizes
    UNION ALL SELECT 'table_retention', count(*), sum(active_users) FROM table_retention
    UNION ALL SELECT 'retention_checkpoint', count(*), sum(users_lost_by_m6)
              FROM retention_checkpoint
    UNION ALL SELECT 'monthly_volume', count(*), sum(total_incidents) FROM monthly_volume
    UNION ALL SELECT 'table_resolution_quality', count(*), sum(total_resolved)
              FROM table_resolution_quality
    UNION ALL SELECT 'top_users', count(*), sum(incident_count) FROM top_users
    UNION ALL SELECT 'rolling_breach_rate', count(*), sum(breached) FROM rolling_breach_rate
) AS totals(analysis, row_count, total)
