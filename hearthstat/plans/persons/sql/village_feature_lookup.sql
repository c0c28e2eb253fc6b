-- uses: person_features
SELECT DISTINCT
    county, town, village, population_density, aging_index, social_increase_rate, house_price_income_ratio,
    unemployment_rate, public_children_ratio, child_care_cover_ratio
FROM person_features
