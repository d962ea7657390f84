-- The edits fill what the standard rules left unknown, so they start from the winner's tidy text.
-- uses: feed_upsert_latest, clean_incidents, label_alias_discovery
WITH texts AS (
    SELECT origin, origin_seq,
           trim(regexp_replace(COLUMNS('_at'), '[\t-\r\x{85}\pZ]+', ' ', 'g')),
           lower(regexp_replace(COLUMNS('priority|state'),
                                '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
    FROM (
        SELECT 'extract' AS origin, ingest_seq AS origin_seq,
               opened_at, resolved_at, priority, state
        FROM incidents_raw
        UNION
        SELECT 'feed', feed_seq, opened_at, resolved_at, priority, state FROM incident_feed
    )
), readings AS (
    SELECT text, try_strptime(text, ['%d-%m-%Y %H:%M', '%m/%d/%Y %H:%M']) AS parsed
    FROM (SELECT opened_at AS text FROM texts UNION SELECT resolved_at FROM texts)
    WHERE text SIMILAR TO '\d\d?[-/]\d\d?[-/]\d{4} \d\d?:\d\d?' AND year(parsed) >= 1
), spellings AS (
    SELECT DISTINCT ON (column_name, alias_label) column_name, alias_label, spelling
    FROM (
        UNPIVOT (SELECT category, assignment_group, location FROM clean_incidents)
        ON COLUMNS(*) INTO NAME column_name VALUE spelling
    ) JOIN label_alias_discovery USING (column_name)
    WHERE lower(spelling) = target_label
    GROUP BY 1, 2, 3
    ORDER BY count(*) DESC, spelling
), edited AS (
    SELECT w.* EXCLUDE (origin, origin_seq, updated_at) REPLACE (
        coalesce(w.opened_at, (SELECT parsed FROM readings WHERE text = t.opened_at)) AS opened_at,
        coalesce(w.resolved_at, (SELECT parsed FROM readings WHERE text = t.resolved_at))
            AS resolved_at,
        CASE WHEN t.priority = 'p4' THEN '4 - Low'
             WHEN t.priority IN ('moderate', 'medium') THEN '3 - Moderate'
             ELSE w.priority END AS priority,
        CASE t.state WHEN 'open' THEN 'New' WHEN 'pending' THEN 'On Hold' ELSE w.state END AS state,
        coalesce(c.spelling, category) AS category,
        coalesce(g.spelling, assignment_group) AS assignment_group,
        coalesce(l.spelling, location) AS location)
    FROM feed_upsert_latest w
    JOIN texts t USING (origin, origin_seq)
    LEFT JOIN spellings c ON c.column_name = 'category' AND c.alias_label = lower(category)
    LEFT JOIN spellings g
        ON g.column_name = 'assignment_group' AND g.alias_label = lower(assignment_group)
    LEFT JOIN spellings l ON l.column_name = 'location' AND l.alias_label = lower(location)
)
SELECT * REPLACE (
    strftime(opened_at, '%Y-%m') AS incident_month,
    round_even(date_diff('second', opened_at, resolved_at) / 36, 0) / 100 AS resolution_hrs_calc)
FROM edited
