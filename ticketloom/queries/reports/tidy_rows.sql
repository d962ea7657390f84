-- Raw rows with outer white space removed and the missing words turned into null.
-- uses: raw_rows
WITH stripped AS (
    SELECT COLUMNS(lambda c: c SIMILAR TO '.*_seq|batch_date|updated_at'),
           regexp_replace(COLUMNS(lambda c: c NOT SIMILAR TO '.*_seq|batch_date|updated_at'),
                          '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM raw_rows
)
SELECT if(COLUMNS(*)::VARCHAR IN ('', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'na', 'None', 'TBD'),
          NULL, COLUMNS(*))
FROM stripped
