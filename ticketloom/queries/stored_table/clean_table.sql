-- uses: stored_rows
SELECT * EXCLUDE (ingest_seq) FROM stored_rows
