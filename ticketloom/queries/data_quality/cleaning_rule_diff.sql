-- uses: stored_rows, first_arrivals
WITH compared AS (
    SELECT ingest_seq,
           t.user_id IS DISTINCT FROM r.user_id AS user_id,
           t.cohort_month IS DISTINCT FROM r.cohort_month AS cohort_month,
           t.months_since_onboard IS DISTINCT FROM r.months_since_onboard AS months_since_onboard,
           t.priority IS DISTINCT FROM r.priority AS priority,
           t.state IS DISTINCT FROM r.state AS state,
           t.sla_breached IS DISTINCT FROM r.sla_breached AS sla_breached,
           t.incident_month IS DISTINCT FROM r.incident_month AS incident_month,
           (calc_resolution_hrs IS NULL) <> (resolution_hrs_calc IS NULL)
               OR abs(calc_resolution_hrs - resolution_hrs_calc) > 0.015 AS hours
    FROM stored_rows t JOIN first_arrivals r USING (ingest_seq)
)
SELECT ingest_seq, difference
FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (ingest_seq)) INTO NAME difference VALUE differs)
WHERE differs
UNION ALL
SELECT ingest_seq, 'only_in_table' FROM stored_rows ANTI JOIN first_arrivals USING (ingest_seq)
UNION ALL
SELECT ingest_seq, 'only_in_reports' FROM first_arrivals ANTI JOIN stored_rows USING (ingest_seq)
