-- Each readable date text with its layout and time.
-- uses: tidy_rows
WITH texts AS (
    SELECT text, regexp_replace(text, '[\t-\r\x{85}\pZ]+', ' ', 'g') AS spaced
    FROM (SELECT opened_at AS text FROM tidy_rows UNION SELECT resolved_at FROM tidy_rows)
), readings AS (
    SELECT text,
           CASE regexp_replace(regexp_replace(spaced, '\d{4}', 'Y'), '\d\d?', 'n', 'g')
               WHEN 'Y-n-n n:n:n' THEN 'yyyy-M-d H:m:s'
               WHEN 'n/n/Y n:n' THEN 'd/M/yyyy H:m'
               WHEN 'n-n-Y' THEN 'M-d-yyyy'
               WHEN 'Y/n/n n:n' THEN 'yyyy/M/d H:m'
               WHEN 'Y-n-n' THEN 'yyyy-M-d'
               WHEN 'n/n/Y' THEN 'd/M/yyyy'
           END AS layout,
           CASE layout
               WHEN 'yyyy-M-d H:m:s' THEN try_strptime(spaced, '%Y-%m-%d %H:%M:%S')
               WHEN 'd/M/yyyy H:m' THEN try_strptime(spaced, '%d/%m/%Y %H:%M')
               WHEN 'M-d-yyyy' THEN try_strptime(spaced, '%m-%d-%Y')
               WHEN 'yyyy/M/d H:m' THEN try_strptime(spaced, '%Y/%m/%d %H:%M')
               WHEN 'yyyy-M-d' THEN try_strptime(spaced, '%Y-%m-%d')
               WHEN 'd/M/yyyy' THEN try_strptime(spaced, '%d/%m/%Y')
           END AS parsed
    FROM texts
)
SELECT * FROM readings WHERE year(parsed) >= 1
