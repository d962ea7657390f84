-- uses: monthly_trend
SELECT incident_month, total_incidents, breach_rate_pct, avg_resolution_hrs
FROM monthly_trend
ORDER BY incident_month DESC
LIMIT 6
