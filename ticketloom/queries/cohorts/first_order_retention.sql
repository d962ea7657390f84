WITH aged AS (
    SELECT o_custkey, o_orderdate, min(o_orderdate) OVER (PARTITION BY o_custkey) AS first_order
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT strftime(first_order, '%Y-%m') AS cohort_month,
       date_diff('month', first_order, o_orderdate) AS months_since_onboard,
       count(DISTINCT o_custkey) AS active_users,
       max(active_users) OVER (PARTITION BY cohort_month) AS cohort_size,
       round_even(1000 * active_users / cohort_size, 0) / 10 AS retention_pct
FROM aged
WHERE months_since_onboard <= 11
GROUP BY 1, 2
