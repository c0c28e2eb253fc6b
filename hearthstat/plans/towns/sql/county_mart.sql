-- uses: county_years
SELECT
    year, county, disposable_income_median, unemployment_rate, mbr AS mortgage_burden_ratio, pir AS price_income_ratio,
    age_15_19_female AS female_labor_ratio_15_19,
    age_20_24_female AS female_labor_ratio_20_24,
    age_25_29_female AS female_labor_ratio_25_29,
    age_30_34_female AS female_labor_ratio_30_34,
    age_35_39_female AS female_labor_ratio_35_39,
    age_40_44_female AS female_labor_ratio_40_44,
    CAST(round(CAST(mean_age_childbearing AS DECIMAL(18, 8)), 1) AS DOUBLE) AS mean_age_childbearing,
    CAST(round(CAST(mean_age_first_childbearing AS DECIMAL(18, 8)), 1) AS DOUBLE) AS mean_age_first_childbearing,
    CAST(round(CAST(home_ownership_rate AS DECIMAL(18, 8)), 2) AS DOUBLE) AS home_ownership_rate,
    total_school_nums, public_school_nums, total_children, public_children,
    private_childcare_center, public_to_private_childcare_center
FROM county_years
WHERE year <= 108
