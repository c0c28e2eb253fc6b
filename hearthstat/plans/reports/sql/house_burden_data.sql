-- uses: housing_figures
WITH changes AS (
    SELECT now.file_name, now.year, now.season, now.city, CAST(now.figure AS DOUBLE) AS figure,
        CAST(round(now.figure - earlier.figure, 4) AS DOUBLE) AS change
    FROM housing_figures now
    LEFT JOIN housing_figures earlier
        ON earlier.file_name = now.file_name AND earlier.city = now.city AND earlier.entry = now.entry - 4
)
SELECT year, season, city, p.figure AS pir, p.change AS year_change_pir, m.figure AS mbr, m.change AS year_change_mbr
FROM changes p JOIN changes m USING (year, season, city)
WHERE p.file_name = '房價所得比.csv' AND m.file_name = '貸款負擔率.csv'
