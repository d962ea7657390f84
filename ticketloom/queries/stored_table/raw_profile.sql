-- uses: duplicate_audit, blank_audit, priority_counts, state_counts
-- uses: cohort_distribution, resolved_missing_date
SELECT 'ids' AS audit, NULL::VARCHAR AS item, measure, n
FROM (UNPIVOT duplicate_audit ON COLUMNS(*) INTO NAME measure VALUE n)
UNION ALL SELECT 'blanks', replace(field, 'null_', ''), 'rows', n
FROM (UNPIVOT blank_audit ON COLUMNS(*) INTO NAME field VALUE n)
UNION ALL SELECT 'priority', priority, 'rows', cnt FROM priority_counts
UNION ALL SELECT 'state', state, 'rows', cnt FROM state_counts
UNION ALL SELECT 'cohorts', cohort_month, 'users', users FROM cohort_distribution
UNION ALL SELECT 'cohorts', cohort_month, 'incidents', incidents FROM cohort_distribution
UNION ALL SELECT 'resolved_missing_date', NULL, 'rows', * FROM resolved_missing_date
