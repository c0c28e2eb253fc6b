-- uses: matched_cohort, person_features
SELECT outcome, count(person_sn) AS persons, count(*) FILTER (have_child = 1) AS with_child
FROM unnest([
    'no_village', 'no_housing', 'no_unemployment', 'no_kindergarten', 'no_childcare', 'no_labor', 'null_value', 'kept'
]) outcomes (outcome)
LEFT JOIN (
    SELECT *,
        coalesce(unmatched, IF(person_sn IN (SELECT person_sn FROM person_features), 'kept', 'null_value')) AS outcome
    FROM matched_cohort
) USING (outcome)
GROUP BY outcome
