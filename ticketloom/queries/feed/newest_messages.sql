-- The newest message of each incident.
-- uses: feed_messages
SELECT DISTINCT ON (incident_id) *
FROM feed_messages
WHERE incident_id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, feed_seq DESC
