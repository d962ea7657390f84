-- uses: incident_values
WITH texts AS (
    SELECT ingest_seq, incident_id,
           COLUMNS(* EXCLUDE (ingest_seq, incident_id, incident_month, resolution_hrs_calc))::TEXT
    FROM incident_values
    QUALIFY count(incident_id) OVER (PARTITION BY incident_id) > 1
), fields AS (
    SELECT incident_id, field, count(*) AS copies, min(ingest_seq) AS kept_seq,
           max(ingest_seq) AS last_seq, count(DISTINCT coalesce(text, '')) AS variants
    FROM texts
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (ingest_seq, incident_id))))
    GROUP BY 1, 2
)
SELECT incident_id, copies, kept_seq, last_seq,
       coalesce(string_agg(field, ',' ORDER BY field) FILTER (variants > 1), '')
           AS differing_columns
FROM fields
GROUP BY 1, 2, 3, 4
