-- Each rate is a numerator, a divisor and a rounding unit, and is rounded in integer arithmetic.
-- uses: town_sums
SELECT
    year, county_id, county, town_id, town,
    coalesce(s2, 0) AS population,
    coalesce(s52, 0) AS births_nums,
    coalesce(s59, 0) AS deaths_nums,
    coalesce(s66, 0) AS immigration_nums,
    coalesce(s67, 0) AS migration_nums,
    coalesce(s60, 0) AS married_pairs,
    coalesce(s62, 0) AS divorce_pairs,
    coalesce(aged_0_2, 0) AS age_0_2_population,
    coalesce(aged_3_6, 0) AS age_3_6_population,
    rates[1] AS birth_rate,
    rates[2] AS death_rate,
    rates[3] AS immigration_rate,
    rates[4] AS migration_rate,
    rates[5] AS nature_increase_rate,
    rates[6] AS social_increase_rate,
    rates[7] AS married_rate,
    rates[8] AS divorce_rate,
    rates[9] AS toddler_population,
    rates[10] AS worker_population,
    rates[11] AS elderly_population,
    rates[12] AS aboriginal_population_ratio,
    rates[13] AS child_dependency_ratio,
    rates[14] AS old_age_dependency_ratio
FROM (
    SELECT *, [
        coalesce(sign(r[1]) * ((2 * abs(r[1]) * r[3] + r[2]) // nullif(2 * r[2], 0)) / r[3], 0)
        FOR r IN [
            [1000 * s52, s2, 10000],
            [1000 * s59, s2, 10000],
            [1000 * (s66 - s68), s2, 10000],
            [1000 * (s67 - s69), s2, 10000],
            [1000 * natural_increase, s2, 10000],
            [1000 * social_increase, s2, 10000],
            [1000 * s60, s2, 100],
            [1000 * s62, s2, 100],
            [100 * s33, s2, 10000],
            [100 * s34, s2, 10000],
            [100 * s35, s2, 10000],
            [100 * s82, s2, 10000],
            [100 * s33, s34, 10000],
            [100 * s35, s34, 10000]
        ]
    ] AS rates
    FROM town_sums
)
