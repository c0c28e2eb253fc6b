-- uses: town_sums, postal_code
SELECT row_number() OVER (ORDER BY zipcode NULLS LAST, year, town_id) AS position,
    year, county_id, county, town_id, town, s2 AS population, s52 AS births_nums, s59 AS deaths_nums,
    s66 AS immigration_nums, s67 AS migration_nums, s33 AS toddler_nums, s34 AS worker_nums, s35 AS elderly_nums,
    s60 AS married_pairs, aged_0_2 AS age_0_2_population, aged_3_6 AS age_3_6_population, zipcode
FROM town_sums LEFT JOIN postal_code USING (county, town)
WHERE year <= 108
