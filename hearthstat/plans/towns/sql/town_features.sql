-- uses: town_indicators, town_density, birth_rate_direction, county_years
SELECT
    year, town_id, county, town, birth_rate, death_rate, immigration_rate, migration_rate, married_rate, divorce_rate,
    child_dependency_ratio, old_age_dependency_ratio, density, disposable_income_median, unemployment_rate,
    mbr AS house_burden_ratio,
    CAST(round(CAST(year_change_mbr AS DECIMAL(18, 8)), 2) AS DOUBLE) AS house_burden_yoy,
    pir AS house_price_income_ratio,
    CAST(round(CAST(year_change_pir AS DECIMAL(18, 8)), 2) AS DOUBLE) AS house_price_income_yoy,
    age_20_24_female AS female_labor_ratio_20_24,
    age_25_29_female AS female_labor_ratio_25_29,
    age_30_34_female AS female_labor_ratio_30_34,
    age_35_39_female AS female_labor_ratio_35_39,
    home_ownership_rate,
    (20000 * public_school_nums + total_school_nums) // nullif(2 * total_school_nums, 0) / 1e4
        AS public_kindergarten_ratio,
    public_children_ratio,
    (20000 * public_to_private_childcare_center + totla_childcare_center) // nullif(2 * totla_childcare_center, 0) / 1e4
        AS public_child_care_center_ratio,
    child_care_cover_ratio, lag_birth_rate, rose
FROM town_indicators
JOIN town_density USING (year, town_id, county, town)
JOIN birth_rate_direction USING (year, town_id, county, town, birth_rate)
JOIN county_years USING (year, county)
WHERE county NOT IN ('金門縣', '連江縣')
