SELECT count(*) - count(nullif(replace(COLUMNS('(.+)'), ' ', ''), '')) AS "null_\1"
FROM (
    SELECT user_id, cohort_month, opened_at, resolved_at, priority, state, resolution_hrs
    FROM incidents_raw
)
