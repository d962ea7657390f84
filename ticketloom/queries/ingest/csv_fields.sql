-- Each archived line with its unquoted fields, which are null if it is badly quoted.
WITH lines AS (
    SELECT file_name, line_no,
           if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM export_lines
)
SELECT *,
       CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
           if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), f)
           FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
       ] END AS fields
FROM lines
