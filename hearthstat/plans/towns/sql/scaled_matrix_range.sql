-- uses: scale_town_features
SELECT split, stage, min(cell) AS min_value, max(cell) AS max_value, count(*) AS cell_count
FROM scale_town_features UNPIVOT (cell FOR stage IN (z_score, clipped, scaled))
GROUP BY ALL
