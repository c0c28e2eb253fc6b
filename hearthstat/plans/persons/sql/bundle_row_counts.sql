-- uses: person_features, person_feature_cells, village_feature_lookup, labor_age_lookup
WITH villages AS (
    SELECT count(*) AS persons, (count(*) + 4) // 5 AS tested
    FROM person_features GROUP BY addr_village_cd HAVING count(*) > 1
)
SELECT member, CAST(coalesce(row_count, 0) AS BIGINT) AS row_count
FROM (
    SELECT 'train_scores' AS member, sum(persons - tested) AS row_count FROM villages
    UNION ALL SELECT 'test_scores', sum(tested) FROM villages
    UNION ALL SELECT 'importances', count(DISTINCT feature) FROM person_feature_cells
    UNION ALL SELECT 'villages', count(*) FROM village_feature_lookup
    UNION ALL SELECT 'labor_ages', count(*) FROM labor_age_lookup
    UNION ALL SELECT 'feature_names', 14
)
