-- uses: town_indicators, town_price_to_income, fertility_rate
SELECT year, town_id, county, town, toddler_population, worker_population, elderly_population,
    aboriginal_population_ratio, location_house_price_to_income, age20_24_childbearing, age25_29_childbearing,
    age30_34_childbearing, age35_39_childbearing, mean_age_childbearing, mean_age_first_childbearing
FROM town_indicators
LEFT JOIN town_price_to_income USING (year, county, town)
LEFT JOIN fertility_rate USING (year, county)
WHERE county NOT IN ('金門縣', '連江縣')
