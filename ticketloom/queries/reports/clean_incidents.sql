-- uses: first_arrivals
SELECT * EXCLUDE (ingest_seq) FROM first_arrivals
