-- uses: family_income_exp, fertility_rate, home_ownership_rate, house_burden_data, kindergarten_data
-- uses: labor_force_participation_rate
SELECT job, county, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year,
    county IN (SELECT county FROM demographic) AS known
FROM (
    SELECT 'load_household_budget' AS job, county, year FROM family_income_exp
    UNION ALL SELECT 'load_fertility', county, year FROM fertility_rate
    UNION ALL SELECT 'load_home_ownership', county, year FROM home_ownership_rate
    UNION ALL SELECT 'load_housing_burden', city, year FROM house_burden_data
    UNION ALL SELECT 'load_kindergarten', county, year FROM kindergarten_data
    UNION ALL SELECT 'load_labor_force', area, year FROM labor_force_participation_rate
)
GROUP BY job, county
