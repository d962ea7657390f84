SELECT cohort_month, count(user_id) AS users, sum(tickets)::BIGINT AS incidents
FROM (SELECT cohort_month, user_id, count(*) AS tickets FROM incidents_raw GROUP BY 1, 2)
GROUP BY 1
