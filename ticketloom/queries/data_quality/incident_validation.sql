-- uses: incident_values
WITH checks AS (
    SELECT ingest_seq, incident_id,
           incident_id IS NULL AS missing_id,
           incident_id IS NOT NULL AND ingest_seq > min(ingest_seq) OVER (PARTITION BY incident_id)
               AS duplicate_id,
           user_id IS NULL AS missing_user,
           NOT regexp_full_match(coalesce(cohort_month, ''), '\d{4}-(0[1-9]|1[0-2])') AS bad_cohort,
           opened_at IS NULL AS bad_opened_at,
           state IN ('Resolved', 'Closed') AND resolved_at IS NULL AS done_without_date,
           resolved_at < opened_at AS negative_duration,
           priority = 'Unknown' AS unknown_priority,
           state = 'Unknown' AS unknown_state
    FROM incident_values
)
SELECT ingest_seq, rule_name, incident_id
FROM checks UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (ingest_seq, incident_id))))
WHERE broken
