-- uses: retention_long, retention_wide, monthly_trend, resolution_quality
-- reads feed_upsert_latest as clean_incidents
WITH reports(file_name, label, period, figures) AS (
    SELECT 'cohort_matrix_long.csv', cohort_month, months_since_onboard,
           [UNPACK(COLUMNS(* EXCLUDE cohort_month)::VARCHAR)]
    FROM retention_long
    UNION ALL
    SELECT 'cohort_matrix_wide.csv', cohort_month, 0,
           [UNPACK(COLUMNS(* EXCLUDE cohort_month)::VARCHAR)]
    FROM retention_wide
    UNION ALL
    SELECT 'monthly_trend.csv', incident_month, 0,
           [UNPACK(COLUMNS(* EXCLUDE incident_month)::VARCHAR)]
    FROM monthly_trend
    UNION ALL
    SELECT 'resolution_quality.csv', cohort_month, 0,
           [UNPACK(COLUMNS(* EXCLUDE cohort_month)::VARCHAR)]
    FROM resolution_quality
)
SELECT file_name,
       1 + row_number() OVER (PARTITION BY file_name ORDER BY label, period) AS record_no,
       if(regexp_matches(label, '[,"\r\n]'), '"' || replace(label, '"', '""') || '"', label) || ','
           || array_to_string([if(f = '-0.0', '0.0', coalesce(f, '')) FOR f IN figures], ',')
           AS record_text
FROM reports
UNION ALL VALUES
    ('cohort_matrix_long.csv', 1,
     'cohort_month,months_since_onboard,active_users,cohort_size,retention_pct'),
    ('cohort_matrix_wide.csv', 1, 'cohort_month,M0,M1,M2,M3,M4,M5,M6,M7,M8,M9,M10,M11,cohort_size'),
    ('monthly_trend.csv', 1,
     'incident_month,total_incidents,active_users,sla_breached_count,avg_resolution_hrs,'
         || 'breach_rate_pct,mom_incident_change_pct,rolling_3m_breach_pct'),
    ('resolution_quality.csv', 1,
     'cohort_month,total_resolved,avg_hrs,min_hrs,max_hrs,sla_breaches,breach_rate_pct')
