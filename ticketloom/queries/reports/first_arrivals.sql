-- The first row of each incident, with its place in the arrival order.
-- uses: incident_values
SELECT DISTINCT ON (incident_id) * FROM incident_values ORDER BY ingest_seq
