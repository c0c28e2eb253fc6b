-- uses: house_burden_data, housing_figures
SELECT now.year, now.season, now.city,
    now.pir, round(now.pir - earlier.pir, 4) AS year_change_pir,
    now.mbr, round(now.mbr - earlier.mbr, 4) AS year_change_mbr
FROM house_burden_data now
LEFT JOIN (
    SELECT year, season, city, max(figure) FILTER (file_name = '房價所得比.csv') AS pir,
        max(figure) FILTER (file_name = '貸款負擔率.csv') AS mbr
    FROM housing_figures GROUP BY ALL
) earlier ON earlier.year = now.year - 1 AND earlier.season = now.season AND earlier.city = now.city
