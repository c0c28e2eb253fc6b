-- uses: town_feature_cells
WITH bins AS (
    SELECT feature, CAST(unnest(range(10)) AS INTEGER) AS bin,
        min(cell) - IF(min(cell) = max(cell), 0.5, 0) AS low, max(cell) + IF(min(cell) = max(cell), 0.5, 0) AS high
    FROM town_feature_cells WHERE split = 'train' GROUP BY feature
)
SELECT b.feature, bin, low, high,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
FROM bins b
LEFT JOIN town_feature_cells c
    ON c.feature = b.feature AND cell BETWEEN low AND high AND bin = least(floor(10 * (cell - low) / (high - low)), 9)
GROUP BY ALL
