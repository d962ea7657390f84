-- uses: monthly_trend
WITH paired AS (
    SELECT unnest(['month', 'year']) AS grain,
           unnest([m.incident_month, m.incident_month[1:4]]) AS period,
           m.total_incidents AS this_year, p.total_incidents AS last_year
    FROM monthly_trend m
    LEFT JOIN monthly_trend p
        ON (p.incident_month || '-01')::DATE + INTERVAL 1 YEAR = (m.incident_month || '-01')::DATE
)
SELECT grain, period, sum(this_year)::BIGINT AS current_incidents,
       sum(last_year)::BIGINT AS prior_incidents,
       100 * (current_incidents - prior_incidents) / nullif(prior_incidents, 0) AS yoy_change_pct
FROM paired
GROUP BY 1, 2
