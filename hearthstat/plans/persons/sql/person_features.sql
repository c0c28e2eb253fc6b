-- uses: matched_cohort
SELECT * FROM (SELECT * EXCLUDE (unmatched) FROM matched_cohort) WHERE COLUMNS(*) IS NOT NULL
