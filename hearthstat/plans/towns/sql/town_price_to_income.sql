-- uses: village_years, town_sale_medians, family_income_exp
SELECT *, house_median_price / nullif(disposable_income_median, 0) AS location_house_price_to_income
FROM (
    SELECT t.year, t.county, t.town,
        last_value(house_median_price IGNORE NULLS) OVER so_far AS house_median_price, sale_count,
        last_value(disposable_income_median IGNORE NULLS) OVER so_far AS disposable_income_median
    FROM (SELECT DISTINCT year, county, town FROM village_years) t
    LEFT JOIN town_sale_medians s
        ON s.year = t.year AND s.county = t.county AND s.town = IF(t.county IN ('嘉義市', '新竹市'), t.county, t.town)
    LEFT JOIN family_income_exp i ON i.year = t.year AND i.county = t.county
    WINDOW so_far AS (PARTITION BY t.county, t.town ORDER BY t.year)
)
