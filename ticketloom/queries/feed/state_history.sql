-- uses: feed_messages
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY updated_at, feed_seq) AS place,
           place - row_number() OVER (
               PARTITION BY incident_id, state, priority, assignment_group
               ORDER BY updated_at, feed_seq
           ) AS island
    FROM feed_messages
    WHERE incident_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT incident_id, row_number() OVER runs AS version_no, state, priority, assignment_group,
       min(updated_at) AS valid_from, lead(min(updated_at)) OVER runs AS valid_to,
       count(*) AS messages
FROM placed
GROUP BY incident_id, state, priority, assignment_group, island
WINDOW runs AS (PARTITION BY incident_id ORDER BY min(place))
