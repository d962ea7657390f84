-- The erasure requests with their users read as in the reports.
-- uses: tidy_rows
-- reads request_rows as raw_rows
SELECT request_seq AS request_id, batch_date AS requested_on, user_id FROM tidy_rows
