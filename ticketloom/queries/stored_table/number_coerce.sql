WITH prefixes AS (
    SELECT ingest_seq, resolution_hrs AS hours,
           regexp_extract(months_since_onboard, '^[\t-\r ]*([+-]?\d+)', 1) AS period,
           regexp_extract(reopen_count, '^[\t-\r ]*([+-]?\d+)', 1) AS reopens
    FROM incidents_raw
), integers AS (
    SELECT ingest_seq, hours,
           coalesce(try_cast(COLUMNS('period|reopens') AS BIGINT),
                    CASE
                        WHEN COLUMNS('period|reopens') = '' THEN 0
                        WHEN COLUMNS('period|reopens') LIKE '-%' THEN -9223372036854775807 - 1
                        WHEN COLUMNS('period|reopens') IS NOT NULL THEN 9223372036854775807
                    END) AS "\0"
    FROM prefixes
)
SELECT ingest_seq,
       period AS months_since_onboard,
       CASE WHEN trim(hours, ' ') <> '' THEN coalesce(try_cast(
           regexp_extract(hours, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE
       ), 0) END AS resolution_hrs,
       coalesce(reopens, 0) AS reopen_count
FROM integers
