WITH folded AS (
    SELECT ingest_seq, assignment_group, location,
           translate(trim(COLUMNS(['priority', 'state', 'sla_breached', 'category']), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM incidents_raw
), priorities(label, aliases) AS (
    VALUES ('1 - Critical', ['CRITICAL', 'P1']), ('2 - High', ['HIGH', 'P2']),
           ('3 - Moderate', ['P3']), ('4 - Low', ['LOW'])
)
SELECT ingest_seq,
       coalesce(p.label, 'Unknown') AS priority,
       coalesce(s.label, 'Unknown') AS state,
       f.label AS sla_breached,
       coalesce(category, 'UNKNOWN') AS category,
       coalesce(trim(assignment_group, ' '), 'Unknown') AS assignment_group,
       coalesce(trim(location, ' '), 'Unknown') AS location
FROM folded
LEFT JOIN (SELECT label, unnest(aliases || [upper(label)]) AS spelling FROM priorities) p
    ON p.spelling = folded.priority
LEFT JOIN (VALUES ('New'), ('In Progress'), ('On Hold'), ('Resolved'), ('Closed')) s(label)
    ON upper(s.label) = folded.state
LEFT JOIN (VALUES ('Yes'), ('No')) f(label) ON upper(f.label) = folded.sla_breached
