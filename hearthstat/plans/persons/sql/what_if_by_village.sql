-- uses: village_feature_lookup, labor_age_lookup, leaf_intervals
WITH villages AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, 2 AS education_cd, 0 AS living_type_cd, 0 AS new_disability_category,
        0 AS low_type_cd
    FROM village_feature_lookup JOIN labor_age_lookup USING (county)
    WHERE age = 26 AND female_labor_ratio IS NOT NULL
),
cells AS (
    SELECT * FROM (SELECT *, unnest([0, 1]) AS owns, unnest([0, 1]) AS having_house_type_cd FROM villages)
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (id, county, town, village, owns))))
),
reached AS (
    SELECT id, county, town, village, owns, tree_no, leaf_no, leaf_value
    FROM cells JOIN leaf_intervals USING (feature)
    GROUP BY ALL HAVING bool_and(cell >= low AND cell < high)
)
SELECT county, town, village,
    1 / (1 + exp(-sum(leaf_value) FILTER (owns = 1))) AS score_with_home,
    1 / (1 + exp(-sum(leaf_value) FILTER (owns = 0))) AS score_without_home
FROM reached
GROUP BY id, county, town, village
