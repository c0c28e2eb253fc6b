-- uses: town_feature_cells
SELECT feature, IF(min(cell) < max(cell) AND min(target) < max(target), corr(cell, target), NULL) AS correlation
FROM town_feature_cells
WHERE split = 'train' AND feature <> 'birth_rate'
GROUP BY feature
