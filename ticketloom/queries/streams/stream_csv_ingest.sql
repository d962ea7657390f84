-- uses: csv_ingest
SELECT file_name,
       count(line_no) FILTER (reject_reason IS NULL) AS accepted,
       count(*) FILTER (reject_reason = 'bad_header') AS bad_header,
       count(*) FILTER (reject_reason = 'bad_line') AS bad_line,
       count(DISTINCT incident_id) FILTER (incident_id <> '') AS incident_ids
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN csv_ingest USING (file_name)
GROUP BY 1
