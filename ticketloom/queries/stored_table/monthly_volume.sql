-- uses: stored_facts
WITH months AS (
    SELECT incident_month, count(*) AS total_incidents, count(DISTINCT user_id) AS active_users,
           sum(breach)::BIGINT AS sla_breached_count,
           round(sum(billionths) / (1e8 * count(billionths))) / 10 AS avg_resolution_hrs
    FROM stored_facts
    GROUP BY 1
    HAVING incident_month IS NOT NULL
)
SELECT m.*,
       round(1000 * (m.total_incidents - p.total_incidents) / p.total_incidents) / 10
           AS mom_change_pct,
       round(m.avg_resolution_hrs - p.avg_resolution_hrs, 1) AS resolution_hrs_delta
FROM months m ASOF LEFT JOIN months p ON m.incident_month > p.incident_month
