-- The mean of up to three rates is taken as one exact fraction.
-- uses: stored_facts
WITH months AS (
    SELECT incident_month, count(*) AS total, sum(breach) AS b,
           lag(b, 1, 0) OVER w AS b1, lag(total, 1, 1) OVER w AS t1,
           lag(b, 2, 0) OVER w AS b2, lag(total, 2, 1) OVER w AS t2,
           least(row_number() OVER w, 3)::HUGEINT AS rates
    FROM stored_facts
    GROUP BY 1
    HAVING incident_month IS NOT NULL
    WINDOW w AS (ORDER BY incident_month)
)
SELECT incident_month, total, b::BIGINT AS breached,
       round(1000 * b / total) / 10 AS breach_rate_pct,
       (2000 * (b * t1 * t2 + b1 * total * t2 + b2 * total * t1) // (rates * total * t1 * t2) + 1)
           // 2 / 10 AS rolling_3m_breach_pct
FROM months
