-- Clean incidents with a user and an opening time, and the first day of their month.
-- uses: first_arrivals
SELECT *, date_trunc('month', opened_at) AS month_start
FROM first_arrivals
WHERE user_id IS NOT NULL AND opened_at IS NOT NULL
