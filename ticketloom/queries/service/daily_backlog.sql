-- uses: clean_incidents
WITH stays AS (
    SELECT priority, opened_at::DATE AS entered,
           if(state IN ('Resolved', 'Closed'), greatest(opened_at, resolved_at)::DATE, NULL) AS gone
    FROM clean_incidents
    WHERE opened_at IS NOT NULL
      AND (state IN ('New', 'In Progress', 'On Hold')
           OR state IN ('Resolved', 'Closed') AND resolved_at IS NOT NULL)
)
SELECT priority, backlog_date,
       count(*) FILTER (step = 'entered') AS opened,
       count(*) FILTER (step = 'gone') AS resolved,
       (sum(opened - resolved) OVER (PARTITION BY priority ORDER BY backlog_date))::BIGINT
           AS backlog
FROM (UNPIVOT stays ON entered, gone INTO NAME step VALUE backlog_date)
GROUP BY 1, 2
