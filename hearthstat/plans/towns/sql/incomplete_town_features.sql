-- uses: town_features
SELECT year, town_id, county, town, CAST(count(*) AS INTEGER) AS missing_count,
    string_agg(feature, ',' ORDER BY feature) AS missing
FROM town_features
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (year, town_id, county, town, lag_birth_rate))))
WHERE cell IS NULL AND year <> 109
GROUP BY ALL
