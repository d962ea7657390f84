-- Each clean incident with every saved view that it passes.
-- uses: clean_incidents
SELECT view_id, c.*
FROM clean_incidents c JOIN saved_views
    ON (coalesce(len(cohort_months), 0) = 0 OR list_contains(cohort_months, cohort_month))
    AND (coalesce(len(priorities), 0) = 0 OR list_contains(priorities, priority))
    AND (coalesce(len(states), 0) = 0 OR list_contains(states, state))
    AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category))
    AND (coalesce(len(locations), 0) = 0 OR list_contains(locations, location))
    AND (from_month IS NULL OR incident_month >= from_month)
    AND (to_month IS NULL OR incident_month <= to_month)
