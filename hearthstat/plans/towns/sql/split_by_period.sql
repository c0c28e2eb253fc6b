-- uses: complete_town_years
SELECT year, town_id, split, birth_rate, rose, [
    death_rate, immigration_rate, migration_rate, married_rate, divorce_rate, child_dependency_ratio,
    old_age_dependency_ratio, density, disposable_income_median, unemployment_rate, house_burden_ratio,
    house_burden_yoy, house_price_income_ratio, house_price_income_yoy, female_labor_ratio_20_24,
    female_labor_ratio_25_29, female_labor_ratio_30_34, female_labor_ratio_35_39, home_ownership_rate,
    public_kindergarten_ratio, public_children_ratio, public_child_care_center_ratio, child_care_cover_ratio
] AS features
FROM complete_town_years
