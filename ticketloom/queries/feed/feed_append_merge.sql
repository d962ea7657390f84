-- uses: first_arrivals, feed_messages
SELECT * EXCLUDE (ingest_seq), 'extract' AS origin, ingest_seq AS origin_seq FROM first_arrivals
UNION ALL
SELECT m.* EXCLUDE (feed_seq, batch_date, updated_at), 'feed', feed_seq
FROM feed_messages m ANTI JOIN first_arrivals e ON e.incident_id IS NOT DISTINCT FROM m.incident_id
QUALIFY row_number() OVER (PARTITION BY m.incident_id ORDER BY batch_date, feed_seq) = 1
