-- uses: family_income_exp, fertility_rate, home_ownership_rate, house_burden_data, kindergarten_data
-- uses: labor_force_participation_rate, postal_code, kindergarten_info, town_mart
-- uses: county_mart, town_features, person_features
SELECT 'load_household_budget' AS job, count(*) AS row_count FROM family_income_exp
UNION ALL SELECT 'load_fertility', count(*) FROM fertility_rate
UNION ALL SELECT 'load_home_ownership', count(*) FROM home_ownership_rate
UNION ALL SELECT 'load_housing_burden', count(*) FROM house_burden_data
UNION ALL SELECT 'load_kindergarten', count(*) FROM kindergarten_data
UNION ALL SELECT 'load_labor_force', count(*) FROM labor_force_participation_rate
UNION ALL SELECT 'load_postal_codes', count(*) FROM postal_code
UNION ALL SELECT 'load_facility_directory', count(*) FROM kindergarten_info
UNION ALL SELECT 'town_mart', count(*) FROM town_mart
UNION ALL SELECT 'county_mart', count(*) FROM county_mart
UNION ALL SELECT 'town_features', count(*) FROM town_features
UNION ALL SELECT 'person_features', count(*) FROM person_features
