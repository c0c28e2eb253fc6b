-- uses: person_features, person_feature_cells
WITH cells AS (
    SELECT person_sn, feature, feature_value AS cell FROM person_feature_cells
    UNION ALL SELECT person_sn, 'have_child', have_child FROM person_features
)
SELECT a.feature AS column_a, b.feature AS column_b,
    IF(min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell), corr(a.cell, b.cell), NULL) AS correlation
FROM cells a JOIN cells b USING (person_sn)
GROUP BY ALL
