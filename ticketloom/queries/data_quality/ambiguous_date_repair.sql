-- uses: tidy_rows, date_readings, incident_values
WITH readings AS (
    SELECT ingest_seq, parsed AS read_as,
           try_strptime(strftime(parsed, '%Y %d %m %H:%M'), '%Y %m %d %H:%M') AS exchanged,
           CASE WHEN regexp_full_match(v.cohort_month, '\d{4}-\d\d') AND v.cohort_month >= '0001'
                THEN try_strptime(v.cohort_month, '%Y-%m') END AS cohort,
           nullif(greatest(v.months_since_onboard, 0), 0) AS period
    FROM tidy_rows t
    JOIN date_readings ON text = t.opened_at
    JOIN incident_values v USING (ingest_seq)
    WHERE layout LIKE 'd/M/%' AND day(parsed) <= 12 AND day(parsed) <> month(parsed)
)
SELECT ingest_seq, read_as,
       CASE period
           WHEN date_diff('month', cohort, read_as) THEN 'confirmed'
           WHEN date_diff('month', cohort, exchanged) THEN 'swapped'
           ELSE 'undecided'
       END AS verdict,
       if(verdict = 'swapped', exchanged, read_as) AS repaired_at
FROM readings
