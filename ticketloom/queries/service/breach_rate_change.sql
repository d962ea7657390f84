-- uses: clean_incidents, monthly_trend
WITH months AS (
    SELECT incident_month, total_incidents,
           lag(incident_month) OVER (ORDER BY incident_month) AS previous_month,
           100 * sla_breached_count / total_incidents AS rate,
           rate - lag(rate) OVER (ORDER BY incident_month) AS change_pp
    FROM monthly_trend
    WHERE total_incidents > 0
), cells AS (
    SELECT incident_month, priority, count(incident_id) / any_value(total_incidents) AS weight,
           100 * count(*) FILTER (sla_breached = 'Yes') / count(incident_id) AS own_rate
    FROM clean_incidents JOIN months USING (incident_month)
    GROUP BY 1, 2
    HAVING count(incident_id) > 0
), mix AS (
    SELECT m.incident_month,
           sum(if(c.incident_month = m.incident_month, weight, -weight)) * avg(own_rate) AS points
    FROM months m JOIN cells c ON c.incident_month IN (m.incident_month, m.previous_month)
    GROUP BY m.incident_month, priority
)
SELECT incident_month, rate AS breach_rate_pct, change_pp, sum(points) AS mix_pp,
       change_pp - mix_pp AS performance_pp
FROM months JOIN mix USING (incident_month)
WHERE previous_month IS NOT NULL
GROUP BY 1, 2, 3
