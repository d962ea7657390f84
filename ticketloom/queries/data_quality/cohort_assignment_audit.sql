-- uses: clean_incidents
SELECT c.user_id, r.user_id IS NOT NULL AS in_roster,
       strftime(onboarded_on, '%Y-%m') AS roster_cohort,
       count(*) AS incidents,
       count(DISTINCT cohort_month) AS cohort_labels,
       if(onboarded_on IS NULL, NULL,
          count(*) FILTER (cohort_month <> strftime(onboarded_on, '%Y-%m'))) AS wrong_cohort,
       if(onboarded_on IS NULL, NULL,
          count(*) FILTER (months_since_onboard <> date_diff('month', onboarded_on, opened_at)))
           AS wrong_period,
       if(onboarded_on IS NULL, NULL, count(*) FILTER (opened_at < onboarded_on))
           AS before_onboarding
FROM clean_incidents c LEFT JOIN user_roster r ON r.user_id = c.user_id
WHERE c.user_id IS NOT NULL
GROUP BY c.user_id, r.user_id, onboarded_on
HAVING onboarded_on IS NULL OR cohort_labels > 1
    OR wrong_cohort + wrong_period + before_onboarding > 0
