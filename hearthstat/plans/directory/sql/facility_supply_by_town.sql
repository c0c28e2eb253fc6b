-- uses: town_indicators, kindergarten_info
SELECT town_id, county, town, age_3_6_population,
    count(listed) AS facilities,
    count(*) FILTER (types = '公立') AS public_facilities,
    CAST(coalesce(sum(quota), 0) AS BIGINT) AS places,
    places / nullif(age_3_6_population, 0) AS places_per_child
FROM town_indicators
LEFT JOIN (
    SELECT DISTINCT county, town, name, address, types, quota, true AS listed FROM kindergarten_info
) USING (county, town)
WHERE year = 108
GROUP BY town_id, county, town, age_3_6_population
