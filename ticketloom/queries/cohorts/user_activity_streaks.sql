-- uses: dated_activity
WITH months AS (
    SELECT user_id, incident_month, count(*) AS incidents,
           date_diff('month', lag(month_start) OVER w, month_start) - 1 AS gap,
           12 * year(month_start) + month(month_start) - row_number() OVER w AS island
    FROM dated_activity
    GROUP BY user_id, incident_month, month_start
    WINDOW w AS (PARTITION BY user_id ORDER BY month_start)
)
SELECT user_id, sum(incidents)::BIGINT AS incidents, min(incident_month) AS first_month,
       max(incident_month) AS last_month, count(*) AS active_months,
       max(streak) AS longest_streak, coalesce(max(gap), 0) AS longest_gap
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, island) AS streak FROM months)
GROUP BY 1
