SELECT count(*) FILTER (
           regexp_full_match(state, ' *(resolved|closed) *', 'i')
           AND (resolved_at IS NULL OR regexp_full_match(resolved_at, ' *(NULL|null|N/A|n/a)? *'))
       ) AS resolved_missing_date
FROM incidents_raw
