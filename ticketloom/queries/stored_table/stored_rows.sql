-- The clean table's rows, with the place in the arrival order of the raw row behind each.
-- uses: rewritten_dates, date_text_rewrite, label_normalize, number_coerce
SELECT ingest_seq, r.incident_id, r.number, r.user_id, r.cohort_month, n.months_since_onboard,
       d.opened_at, d.resolved_at, l.priority, l.state, l.category, l.assignment_group, l.location,
       n.resolution_hrs, l.sla_breached, n.reopen_count,
       d.incident_month, d.incident_year, d.incident_month_num,
       if(d.opened_at IS NULL OR d.resolved_at IS NULL, n.resolution_hrs,
          round(date_diff('second', opened_time, resolved_time) / 36) / 100) AS calc_resolution_hrs
FROM incidents_raw r
JOIN rewritten_dates USING (ingest_seq)
JOIN date_text_rewrite d USING (ingest_seq)
JOIN label_normalize l USING (ingest_seq)
JOIN number_coerce n USING (ingest_seq)
WHERE ingest_seq IN (
    SELECT min(ingest_seq) FROM incidents_raw
    WHERE incident_id NOT SIMILAR TO ' *'
    GROUP BY incident_id
)
