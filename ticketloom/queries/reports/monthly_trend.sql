-- uses: clean_incidents
SELECT *,
       round_even(1000 * (total_incidents - lag(total_incidents) OVER months)
                  / nullif(lag(total_incidents) OVER months, 0), 0) / 10 AS mom_incident_change_pct,
       round_even(avg(round(breach_rate_pct * 10)) OVER (months ROWS 2 PRECEDING), 0) / 10
           AS rolling_3m_breach_pct
FROM (
    SELECT incident_month,
           count(incident_id) AS total_incidents,
           count(DISTINCT user_id) AS active_users,
           count(*) FILTER (sla_breached = 'Yes') AS sla_breached_count,
           round_even(sum(round(resolution_hrs_calc * 100)) / (10 * count(resolution_hrs_calc)), 0)
               / 10 AS avg_resolution_hrs,
           round_even(1000 * sla_breached_count / nullif(total_incidents, 0), 0) / 10
               AS breach_rate_pct
    FROM clean_incidents
    WHERE opened_at IS NOT NULL
    GROUP BY 1
)
WINDOW months AS (ORDER BY incident_month)
