-- uses: town_feature_cells
SELECT a.feature AS column_a, b.feature AS column_b,
    IF(min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell), corr(a.cell, b.cell), NULL) AS correlation
FROM town_feature_cells a JOIN town_feature_cells b USING (year, town_id, split)
WHERE split = 'train'
GROUP BY ALL
