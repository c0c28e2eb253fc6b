-- The sums over each town's villages; s52 is that of column52.
-- uses: village_years
SELECT
    year, county_id, county, town_id, town, count(*) AS villages,
    CAST(sum(column2) AS BIGINT) AS s2,
    CAST(sum(column33) AS BIGINT) AS s33,
    CAST(sum(column34) AS BIGINT) AS s34,
    CAST(sum(column35) AS BIGINT) AS s35,
    CAST(sum(column52) AS BIGINT) AS s52,
    CAST(sum(column59) AS BIGINT) AS s59,
    CAST(sum(column60) AS BIGINT) AS s60,
    CAST(sum(column62) AS BIGINT) AS s62,
    CAST(sum(column66) AS BIGINT) AS s66,
    CAST(sum(column67) AS BIGINT) AS s67,
    CAST(sum(column68) AS BIGINT) AS s68,
    CAST(sum(column69) AS BIGINT) AS s69,
    CAST(sum(column82) AS BIGINT) AS s82,
    CAST(sum(column52 - column59) AS BIGINT) AS natural_increase,
    CAST(sum(column66 - column67) AS BIGINT) AS social_increase,
    CAST(sum(column108 + column109 + column110) AS BIGINT) AS aged_0_2,
    CAST(sum(column111 + column112 + column113 + column114) AS BIGINT) AS aged_3_6
FROM village_years
GROUP BY ALL
