-- The accepted CSV records, each file's lines numbered on from those of the files before it.
-- uses: csv_ingest
WITH accepted AS (
    SELECT * EXCLUDE (reject_reason) FROM csv_ingest WHERE reject_reason IS NULL
), files AS (
    SELECT file_name, sum(max(line_no)) OVER (ORDER BY file_name) - max(line_no) AS lines_before
    FROM accepted
    GROUP BY 1
)
SELECT (lines_before + line_no)::BIGINT AS ingest_seq, accepted.* EXCLUDE (file_name, line_no)
FROM accepted JOIN files USING (file_name)
