-- uses: town_sums
SELECT year, town_id, villages, s2 AS population, s52 AS births_nums, s59 AS deaths_nums,
    (20000000 * s52 + s2) // nullif(2 * s2, 0) / 1e4 AS birth_rate
FROM town_sums
