-- uses: feed_messages
SELECT DISTINCT ON (incident_id) * EXCLUDE (feed_seq, batch_date, updated_at), feed_seq
FROM feed_messages
ORDER BY feed_seq
