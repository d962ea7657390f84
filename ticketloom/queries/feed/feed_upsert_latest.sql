-- uses: first_arrivals, newest_messages
SELECT * EXCLUDE (feed_seq, batch_date, updated_at), 'feed' AS origin, feed_seq AS origin_seq,
       updated_at
FROM newest_messages
UNION ALL
SELECT * EXCLUDE (ingest_seq), 'extract', ingest_seq, NULL
FROM first_arrivals ANTI JOIN newest_messages USING (incident_id)
WHERE incident_id IS NOT NULL
