-- uses: workbook_cells
WITH sheet AS (
    SELECT * FROM workbook_cells WHERE book = '育齡婦女之年齡別生育率.xlsx' AND sheet_no = 0 AND col_no <= 217
),
counties AS (SELECT cell_text AS name, row_number() OVER (ORDER BY col_no) - 2 AS block FROM sheet WHERE row_no = 2),
rates AS (
    SELECT
        TRY_CAST(rtrim(years.stripped, '年') AS INTEGER) AS year, IF(name = '桃園縣', '桃園市', name) AS county,
        coalesce(max(cell.number) FILTER (band.stripped = '15-19歲'), 0) AS age15_19_childbearing,
        coalesce(max(cell.number) FILTER (band.stripped = '20-24歲'), 0) AS age20_24_childbearing,
        coalesce(max(cell.number) FILTER (band.stripped = '25-29歲'), 0) AS age25_29_childbearing,
        coalesce(max(cell.number) FILTER (band.stripped = '30-34歲'), 0) AS age30_34_childbearing,
        coalesce(max(cell.number) FILTER (band.stripped = '35-39歲'), 0) AS age35_39_childbearing,
        coalesce(max(cell.number) FILTER (band.stripped = '40-44歲'), 0) AS age40_44_childbearing,
        coalesce(max(cell.number) FILTER (band.stripped = '45-49歲'), 0) AS age45_49_childbearing
    FROM sheet cell
    JOIN counties ON block = (cell.col_no - 1) // 7
    JOIN sheet band ON band.row_no = 3 AND band.col_no = (cell.col_no - 1) % 7 + 1
    JOIN sheet years ON years.row_no = cell.row_no AND years.col_no = 0
    WHERE cell.row_no >= 4 AND cell.col_no >= 1
    GROUP BY years.stripped, name
    HAVING count(cell.number) > 0
),
age_cells AS (SELECT * FROM workbook_cells WHERE book = '首次生產婦女之平均年齡(生第一胎平均年齡).xls'),
ages AS (
    SELECT
        TRY_CAST(rtrim(years.stripped, '年') AS INTEGER) AS year, counties.stripped AS county,
        max(cell.number) FILTER (cell.sheet_no = 2) AS mean_age_childbearing,
        max(cell.number) FILTER (cell.sheet_no = 3) AS mean_age_first_childbearing
    FROM age_cells cell
    JOIN age_cells years ON years.sheet_no = cell.sheet_no AND years.col_no = cell.col_no
    JOIN age_cells counties ON counties.sheet_no = cell.sheet_no AND counties.row_no = cell.row_no
    WHERE years.row_no = 2 AND counties.col_no = 37 AND cell.row_no BETWEEN 3 AND 25 AND cell.col_no BETWEEN 38 AND 47
    GROUP BY ALL
)
SELECT * FROM rates LEFT JOIN ages USING (year, county) WHERE year >= 100
