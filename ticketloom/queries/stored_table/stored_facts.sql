-- The clean table with its hours as whole billionths, which add up exactly, and a 0/1 breach.
-- uses: clean_table
SELECT *,
       round(calc_resolution_hrs * 1e9) AS billionths,
       (sla_breached IS NOT DISTINCT FROM 'Yes')::INTEGER AS breach,
       state IN ('Resolved', 'Closed') AND billionths IS NOT NULL AS is_timed_resolution
FROM clean_table
