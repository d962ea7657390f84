-- uses: first_arrivals, csv_ingest, csv_fields
-- reads csv_raw_table as raw_rows
WITH origins AS (
    SELECT ingest_seq, file_name, line_no
    FROM (SELECT ingest_seq, row_number() OVER (ORDER BY ingest_seq) AS n FROM raw_rows)
    JOIN (
        SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS n
        FROM csv_ingest
        WHERE reject_reason IS NULL
    ) USING (n)
), named AS (
    SELECT ingest_seq, unnest(list_distinct(h.fields)) AS name, h.fields AS header, l.fields
    FROM origins
    JOIN csv_fields l USING (file_name, line_no)
    JOIN csv_fields h ON h.file_name = l.file_name AND h.line_no = 1
), extras AS (
    SELECT ingest_seq, name,
           regexp_replace(fields[list_position(header, name)],
                          '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS value
    FROM named
    WHERE value NOT IN ('', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'na', 'None', 'TBD')
      AND name NOT IN ('', 'incident_id', 'number', 'user_id', 'cohort_month',
                       'months_since_onboard', 'opened_at', 'resolved_at', 'priority', 'state',
                       'category', 'assignment_group', 'location', 'resolution_hrs', 'sla_breached',
                       'reopen_count', 'incident_month', 'resolution_hrs_calc')
)
SELECT f.* EXCLUDE (ingest_seq), coalesce(names, []) AS extra_names,
       coalesce(texts, []) AS extra_values
FROM first_arrivals f LEFT JOIN (
    SELECT ingest_seq, list(name ORDER BY name) AS names, list(value ORDER BY name) AS texts
    FROM extras
    GROUP BY 1
) USING (ingest_seq)
