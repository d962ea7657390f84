-- The rows that the reports' cleaning starts from.
SELECT * FROM incidents_raw
