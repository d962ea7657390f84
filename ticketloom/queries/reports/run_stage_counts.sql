-- uses: clean_incidents, retention_long, retention_wide, monthly_trend, resolution_quality
SELECT (SELECT count(*) FROM incidents_raw) AS rows_read,
       (SELECT count(*) FROM incidents_raw) - (SELECT count(*) FROM clean_incidents)
           AS duplicates_removed,
       (SELECT count(*) FROM clean_incidents) AS clean_rows,
       (SELECT count(*) FROM retention_long) AS long_rows,
       (SELECT count(*) FROM retention_wide) AS wide_rows,
       (SELECT count(*) FROM monthly_trend) AS trend_rows,
       (SELECT count(*) FROM resolution_quality) AS quality_rows,
       (SELECT max(months_since_onboard) FROM retention_long) AS last_period
