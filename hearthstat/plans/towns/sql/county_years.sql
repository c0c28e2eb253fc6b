-- All indicator tables joined to the counties and years of the village register.
-- uses: village_years, family_income_exp, house_burden_data, labor_force_participation_rate, fertility_rate
-- uses: home_ownership_rate, kindergarten_data, childcare_coverage
SELECT *, (20000 * public_children + total_children) // nullif(2 * total_children, 0) / 1e4 AS public_children_ratio
FROM (SELECT DISTINCT year, county FROM village_years)
LEFT JOIN family_income_exp USING (year, county)
LEFT JOIN (
    SELECT year, area AS county, total AS unemployment_rate, true AS has_unemployment FROM unemployment_rate
) USING (year, county)
LEFT JOIN (SELECT city AS county, * FROM house_burden_data WHERE season = 4) USING (year, county)
LEFT JOIN (SELECT area AS county, * FROM labor_force_participation_rate) USING (year, county)
LEFT JOIN fertility_rate USING (year, county)
LEFT JOIN home_ownership_rate USING (year, county)
LEFT JOIN (SELECT *, true AS has_kindergarten FROM kindergarten_data) USING (year, county)
LEFT JOIN (
    SELECT year - 1911 AS year, city AS county, * EXCLUDE (year, city, total), true AS has_childcare
    FROM childcare_centers
) USING (year, county)
LEFT JOIN childcare_coverage USING (year, county)
