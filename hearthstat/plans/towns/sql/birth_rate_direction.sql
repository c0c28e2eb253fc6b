-- uses: town_indicators
SELECT year, town_id, county, town, birth_rate,
    lag(birth_rate) OVER (PARTITION BY town_id ORDER BY year) AS lag_birth_rate,
    IF(birth_rate > lag_birth_rate, 1, 0) AS rose
FROM town_indicators
