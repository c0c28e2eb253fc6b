-- uses: town_features
SELECT IF(year = 108, 'test', 'train') AS split, * FROM town_features
WHERE year BETWEEN 105 AND 108 AND COLUMNS(*) IS NOT NULL
