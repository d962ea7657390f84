-- Each data line of the archived CSV files, bound by its file's header or rejected.
-- uses: csv_fields
WITH judged AS (
    SELECT l.file_name, l.line_no, l.fields, h.fields AS header,
           CASE
               WHEN h.fields IS NULL OR list_bool_or([
                   len([n FOR n IN h.fields IF n = c]) <> 1
                   FOR c IN ['incident_id', 'number', 'user_id', 'cohort_month',
                             'months_since_onboard', 'opened_at', 'resolved_at', 'priority',
                             'state', 'category', 'assignment_group', 'location',
                             'resolution_hrs', 'sla_breached', 'reopen_count']
               ]) THEN 'bad_header'
               WHEN l.fields IS NULL OR len(l.fields) <> len(h.fields) THEN 'bad_line'
           END AS reject_reason
    FROM csv_fields l LEFT JOIN csv_fields h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no <> 1 AND trim(l.text, ' ') <> ''
)
SELECT file_name, line_no, reject_reason,
       kept[list_position(header, 'incident_id')] AS incident_id,
       kept[list_position(header, 'number')] AS number,
       kept[list_position(header, 'user_id')] AS user_id,
       kept[list_position(header, 'cohort_month')] AS cohort_month,
       kept[list_position(header, 'months_since_onboard')] AS months_since_onboard,
       kept[list_position(header, 'opened_at')] AS opened_at,
       kept[list_position(header, 'resolved_at')] AS resolved_at,
       kept[list_position(header, 'priority')] AS priority,
       kept[list_position(header, 'state')] AS state,
       kept[list_position(header, 'category')] AS category,
       kept[list_position(header, 'assignment_group')] AS assignment_group,
       kept[list_position(header, 'location')] AS location,
       kept[list_position(header, 'resolution_hrs')] AS resolution_hrs,
       kept[list_position(header, 'sla_breached')] AS sla_breached,
       kept[list_position(header, 'reopen_count')] AS reopen_count
FROM (SELECT *, if(reject_reason IS NULL, fields, NULL) AS kept FROM judged)
