-- uses: rewritten_dates
SELECT ingest_seq, opened_at, resolved_at,
       strftime(opened_time, '%Y-%m') AS incident_month,
       incident_month[1:4] AS incident_year,
       incident_month[6:7] AS incident_month_num
FROM rewritten_dates
