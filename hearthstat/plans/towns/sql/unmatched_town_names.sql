-- uses: town_sale_medians, postal_code
SELECT source, county, town, CAST(sum(records) AS BIGINT) AS records
FROM (
    SELECT 'sales' AS source, county, town, sale_count AS records FROM town_sale_medians
    WHERE NOT (county IN ('嘉義市', '新竹市') AND town = county)
    UNION ALL
    SELECT 'postal', county, town, 1 FROM postal_code WHERE county IS NOT NULL AND town IS NOT NULL
) ANTI JOIN demographic USING (county, town)
GROUP BY ALL
