-- uses: view_rows
WITH months AS (
    SELECT view_id, count(incident_id) AS incidents, count(DISTINCT user_id) AS users,
           count(*) FILTER (sla_breached = 'Yes') AS breaches,
           round_even(1000 * breaches / nullif(incidents, 0), 0) / 10 AS rate,
           round_even(sum(round(resolution_hrs_calc * 100)) / (10 * count(resolution_hrs_calc)), 0)
               / 10 AS mean_hours
    FROM view_rows
    WHERE incident_month IS NOT NULL
    GROUP BY view_id, incident_month
), quality AS (
    SELECT view_id,
           round_even(sum(round(resolution_hrs_calc * 100)) / (10 * count(*)), 0) / 10 AS mean_hours
    FROM view_rows
    WHERE state IN ('Resolved', 'Closed') AND cohort_month IS NOT NULL
      AND resolution_hrs_calc IS NOT NULL
    GROUP BY view_id, cohort_month
), sizes AS (
    SELECT view_id, cohort_month, count(DISTINCT user_id) AS users
    FROM view_rows
    WHERE cohort_month IS NOT NULL
    GROUP BY 1, 2
    HAVING users > 0 AND bool_or(months_since_onboard BETWEEN 0 AND 11)
), cells AS (
    SELECT view_id, round_even(1000 * count(DISTINCT user_id) / users, 0) / 10 AS pct
    FROM view_rows JOIN sizes USING (view_id, cohort_month)
    WHERE months_since_onboard BETWEEN 0 AND 11
    GROUP BY view_id, cohort_month, months_since_onboard, users
)
SELECT v.view_id,
       sum(incidents)::BIGINT AS total_incidents,
       coalesce(100 * sum(breaches) / nullif(sum(incidents), 0), 0) AS overall_breach_rate,
       avg(rate) AS avg_breach_rate,
       avg(mean_hours) AS avg_monthly_resolution_hrs,
       sum(users)::BIGINT AS total_active_users,
       (SELECT avg(mean_hours) FROM quality WHERE view_id = v.view_id) AS avg_cohort_resolution_hrs,
       (SELECT sum(users)::BIGINT FROM sizes WHERE view_id = v.view_id) AS total_users,
       (SELECT count(*) FROM sizes WHERE view_id = v.view_id) AS cohorts,
       (SELECT avg(pct) FROM cells WHERE view_id = v.view_id) AS avg_retention_pct
FROM saved_views v LEFT JOIN months ON months.view_id = v.view_id
GROUP BY 1
