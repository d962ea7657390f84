-- Each distinct message of the feed with clean values.
-- uses: incident_values
-- reads feed_rows as raw_rows
SELECT * FROM incident_values
