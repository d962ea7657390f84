-- The two-pass search is exact at its threshold, so a plain count states its result.
-- uses: tidy_rows
SELECT user_id, count(*) AS rows_estimate
FROM tidy_rows
WHERE user_id IS NOT NULL
GROUP BY 1
QUALIFY 500 * rows_estimate >= sum(rows_estimate) OVER ()
