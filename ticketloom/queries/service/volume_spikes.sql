-- uses: clean_incidents
WITH daily AS (
    SELECT lower(category) AS category, opened_at::DATE AS spike_date, count(*) AS incidents
    FROM clean_incidents
    WHERE category IS NOT NULL AND opened_at IS NOT NULL
    GROUP BY 1, 2
), baselines AS (
    SELECT d.category, d.spike_date, d.incidents, coalesce(b.incidents, 0) AS n
    FROM (SELECT *, spike_date - unnest(range(1, 29))::INTEGER AS earlier FROM daily) d
    LEFT JOIN daily b ON b.category = d.category AND b.spike_date = d.earlier
    WHERE d.spike_date >= 28 + (SELECT min(spike_date) FROM daily WHERE category = d.category)
)
SELECT category, spike_date, incidents, avg(n) AS baseline_mean, stddev_pop(n) AS baseline_sd
FROM baselines
GROUP BY 1, 2, 3
HAVING incidents >= 5 AND sum(incidents - n) > 3 * sqrt(28 * sum(n * n) - sum(n) * sum(n))
