-- uses: person_features, person_leaf_patterns
SELECT person_sn, have_child, county, town, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS score,
    IF(score > 0.5, 1, 0) AS predicted
FROM person_features JOIN person_leaf_patterns USING (person_sn)
WHERE bit_count(pattern) = depth
GROUP BY person_sn, have_child, county, town
