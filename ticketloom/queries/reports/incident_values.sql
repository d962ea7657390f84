-- Every raw row with standard labels, parsed times, a whole period, its month and its hours.
-- uses: tidy_rows, date_readings
SELECT t.* REPLACE (
           coalesce(
               CASE
                   WHEN regexp_full_match(months_since_onboard, '[+-]?\d+(\.\d*)?')
                       THEN try_cast(split_part(months_since_onboard, '.', 1) AS BIGINT)
                   WHEN months_since_onboard SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+'
                       THEN try_cast(trunc(try_cast(months_since_onboard AS DOUBLE)) AS BIGINT)
               END, 0) AS months_since_onboard,
           o.parsed AS opened_at,
           r.parsed AS resolved_at,
           CASE
               WHEN lower(priority) IN ('1 - critical', 'critical', 'p1') THEN '1 - Critical'
               WHEN lower(priority) IN ('2 - high', 'high', 'p2') THEN '2 - High'
               WHEN lower(priority) IN ('3 - moderate', 'p3') THEN '3 - Moderate'
               WHEN lower(priority) IN ('4 - low', 'low') THEN '4 - Low'
               ELSE 'Unknown'
           END AS priority,
           coalesce(s.label, 'Unknown') AS state,
           f.label AS sla_breached),
       strftime(o.parsed, '%Y-%m') AS incident_month,
       round_even(date_diff('second', o.parsed, r.parsed) / 36, 0) / 100 AS resolution_hrs_calc
FROM tidy_rows t
LEFT JOIN date_readings o ON o.text = t.opened_at
LEFT JOIN date_readings r ON r.text = t.resolved_at
LEFT JOIN (VALUES ('New'), ('In Progress'), ('On Hold'), ('Resolved'), ('Closed')) s(label)
    ON lower(s.label) = lower(t.state)
LEFT JOIN (VALUES ('Yes'), ('No')) f(label) ON lower(f.label) = lower(t.sla_breached)
