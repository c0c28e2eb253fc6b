-- uses: town_indicators
SELECT side, CAST(position AS INTEGER) AS position, year, county_id, town_id, town, population, birth_rate
FROM (
    SELECT 'head' AS side, row_number() OVER (ORDER BY county_id, town_id, year) AS position, * FROM town_indicators
    UNION ALL
    SELECT 'tail', row_number() OVER (ORDER BY county_id DESC, town_id DESC, year DESC), * FROM town_indicators
)
WHERE position <= 10
