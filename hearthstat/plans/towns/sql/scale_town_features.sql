-- uses: town_feature_cells
WITH standardised AS (
    SELECT year, town_id, feature, split, (cell - centre) / deviation AS z_score,
        IF(split = 'train', least(greatest(z_score, -3), 3), z_score) AS clipped
    FROM town_feature_cells JOIN (
        SELECT feature, avg(cell) AS centre, IF(min(cell) = max(cell), 1, stddev_pop(cell)) AS deviation
        FROM town_feature_cells WHERE split = 'train' AND feature <> 'birth_rate' GROUP BY feature
    ) USING (feature)
)
SELECT standardised.*, (clipped - low) / IF(high = low, 1, high - low) AS scaled
FROM standardised JOIN (
    SELECT feature, min(clipped) AS low, max(clipped) AS high FROM standardised WHERE split = 'train' GROUP BY feature
) USING (feature)
