-- uses: retention_wide, monthly_trend, resolution_quality
SELECT 'cohort_size' AS chart, cohort_month AS label, 'cohort_size' AS series,
       cohort_size::DOUBLE AS figure
FROM retention_wide
UNION ALL
SELECT unnest(['volume_and_breach', 'volume_and_breach', 'monthly_change', 'rolling_breach']),
       incident_month,
       unnest(['total_incidents', 'rolling_3m_breach_pct', 'mom_incident_change_pct',
               'rolling_3m_breach_pct']),
       unnest([total_incidents, rolling_3m_breach_pct, mom_incident_change_pct,
               rolling_3m_breach_pct])
FROM monthly_trend
UNION ALL
SELECT unnest(['hours_and_breach', 'hours_and_breach', 'bubble', 'bubble', 'bubble']),
       cohort_month,
       unnest(['avg_hrs', 'breach_rate_pct', 'avg_hrs', 'breach_rate_pct', 'total_resolved']),
       unnest([avg_hrs, breach_rate_pct, avg_hrs, breach_rate_pct, total_resolved])
FROM resolution_quality
