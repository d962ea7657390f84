-- Every non-null cell of the four reports on the clean incidents.
-- uses: retention_long, retention_wide, monthly_trend, resolution_quality
WITH cells AS (
    SELECT 'retention_long' AS report, cohort_month || '|' || months_since_onboard AS row_key,
           * EXCLUDE (cohort_month, months_since_onboard)
    FROM retention_long
    UNION ALL BY NAME
    SELECT 'retention_wide' AS report, * RENAME (cohort_month AS row_key) FROM retention_wide
    UNION ALL BY NAME
    SELECT 'monthly_trend' AS report, * RENAME (incident_month AS row_key) FROM monthly_trend
    UNION ALL BY NAME
    SELECT 'resolution_quality' AS report, * RENAME (cohort_month AS row_key)
    FROM resolution_quality
)
UNPIVOT (SELECT report, row_key, COLUMNS(* EXCLUDE (report, row_key))::DOUBLE FROM cells)
ON COLUMNS(* EXCLUDE (report, row_key)) INTO NAME measure VALUE figure
