-- uses: village_years
SELECT year, county, enrolled, age_0_2_population,
    (20000 * enrolled + age_0_2_population) // nullif(2 * age_0_2_population, 0) / 1e4 AS child_care_cover_ratio
FROM (SELECT year - 1911 AS year, city AS county, total AS enrolled FROM childcare_centers)
LEFT JOIN (
    SELECT year, county, CAST(sum(column108 + column109 + column110) AS BIGINT) AS age_0_2_population
    FROM village_years GROUP BY year, county
) USING (year, county)
