-- uses: newest_messages
SELECT * FROM (
    SELECT incident_id, m.priority, state, opened_at, target_hrs,
           date_diff('microsecond', opened_at, (SELECT max(updated_at) FROM incident_feed)) / 3600e6
               AS age_hrs
    FROM newest_messages m
    ASOF JOIN sla_targets t ON t.priority = m.priority AND m.opened_at::DATE >= t.valid_from
)
WHERE state IN ('New', 'In Progress', 'On Hold') AND age_hrs > target_hrs
