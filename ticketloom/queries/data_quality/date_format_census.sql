-- uses: tidy_rows, date_readings
SELECT column_name, if(text IS NULL, 'missing', coalesce(d.layout, 'unreadable')) AS layout,
       count(*) AS row_count, min(parsed) AS earliest, max(parsed) AS latest
FROM (
    SELECT 'opened_at' AS column_name, opened_at AS text FROM tidy_rows
    UNION ALL SELECT 'resolved_at', resolved_at FROM tidy_rows
) LEFT JOIN date_readings d USING (text)
GROUP BY 1, 2
