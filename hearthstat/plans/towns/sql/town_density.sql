-- uses: village_years
SELECT year, town_id, county, town, sum(column2 / nullif(crowding, 0)) AS land_area,
    sum(column2) / nullif(land_area, 0) AS density
FROM (
    SELECT *, CASE WHEN regexp_full_match(column7, '-?[0-9]+(\.[0-9]+)?') THEN CAST(column7 AS DOUBLE) END AS crowding
    FROM village_years
)
GROUP BY year, town_id, county, town
