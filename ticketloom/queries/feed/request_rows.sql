-- The erasure requests, under the column names that tidying leaves alone.
SELECT request_id AS request_seq, requested_on AS batch_date, user_id FROM erasure_requests
