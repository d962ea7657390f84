-- uses: clean_incidents
WITH placed AS (
    SELECT count(*) AS n,
           10 * (row_number() OVER (ORDER BY n DESC, user_id) - 1) // count(*) OVER () + 1 AS decile
    FROM clean_incidents
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT decile, count(*) AS users, sum(n)::BIGINT AS incidents,
       min(n) AS min_incidents, max(n) AS max_incidents,
       100 * incidents / sum(incidents) OVER () AS share_pct,
       100 * sum(incidents) OVER (ORDER BY decile) / sum(incidents) OVER () AS cumulative_share_pct
FROM placed
GROUP BY 1
