-- Every cohort member with the features found for them, and the first source that lacks them, if any.
-- uses: person_cohort, county_years, labor_age_lookup
WITH villages AS (
    SELECT replace(v_id, '-', '') AS addr_village_cd, county, town, village, [
        CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN CAST(cell AS DOUBLE) END
        FOR cell IN [column7, column11, column73]
    ] AS figures
    FROM demographic WHERE info_time = '108Y'
)
SELECT
    person_sn, have_child, addr_village_cd, county, town, village, age, education_cd, living_type_cd,
    new_disability_category, low_type_cd, having_house_type_cd, figures[1] AS population_density,
    figures[2] AS aging_index, figures[3] AS social_increase_rate, pir AS house_price_income_ratio, unemployment_rate,
    public_children_ratio, child_care_cover_ratio, female_labor_ratio,
    CASE
        WHEN town IS NULL THEN 'no_village'
        WHEN season IS NULL THEN 'no_housing'
        WHEN has_unemployment IS NULL THEN 'no_unemployment'
        WHEN has_kindergarten IS NULL THEN 'no_kindergarten'
        WHEN has_childcare IS NULL THEN 'no_childcare'
        WHEN has_labor IS NULL THEN 'no_labor'
    END AS unmatched
FROM person_cohort
LEFT JOIN villages USING (addr_village_cd)
LEFT JOIN (SELECT * FROM county_years WHERE year = 108) USING (county)
LEFT JOIN (SELECT *, true AS has_labor FROM labor_age_lookup) USING (county, age)
