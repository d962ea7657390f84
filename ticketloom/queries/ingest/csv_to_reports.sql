-- Every non-null report cell, and the number of clean rows, of the accepted CSV records.
-- uses: clean_incidents, report_cells
-- reads csv_raw_table as raw_rows
SELECT * FROM report_cells
UNION ALL
SELECT 'clean_incidents', 'all', 'rows', count(*) FROM clean_incidents
