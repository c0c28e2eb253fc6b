-- Every figure of every workbook that passes its checks. spelled is the area's name before its repair.
-- uses: workbook_cells, labor_rows, failed_sheets
WITH books AS (SELECT DISTINCT book, workbook_id, issued_on, file_name, file_year FROM workbook_cells),
budget_cells AS (
    SELECT * FROM workbook_cells WHERE contains(file_name, '平均每戶家庭收支按區域別分.xls') AND sheet_no <= 5
),
budget_found AS (
    SELECT head.book, head.stripped, label.cell_text AS label, max(cell.number) AS number
    FROM budget_cells head
    JOIN budget_cells cell USING (book, sheet_no, col_no)
    JOIN budget_cells label ON label.book = cell.book AND label.sheet_no = cell.sheet_no AND label.row_no = cell.row_no
    WHERE head.row_no = 5 AND head.col_no BETWEEN 1 AND 7 AND label.col_no = 0
        AND IF(cell.sheet_no < 3, cell.row_no BETWEEN 9 AND 14 OR cell.row_no = 29, cell.row_no BETWEEN 32 AND 38)
    GROUP BY ALL
),
budget_wanted AS (
    SELECT DISTINCT book, file_year, stripped, unnest(map_entries(MAP {
        'households': '家庭戶數',
        'persons_per_household': '平均每戶人數',
        'adults_per_household': '平均每戶成年人數',
        'persons_employed_per_household': '平均每戶就業人數',
        'income_recipients_per_household': '平均每戶所得收入者人數',
        'total_receipts': '一、所得收入總計',
        'nonconsumption_expenditures': '二、非消費支出',
        'disposable_income_mean': '可支配所得(平均數)',
        'disposable_income_median': '可支配所得(中位數)',
        'consumption_expenditures': '消費支出',
        'saving': '儲蓄',
        'current_receipts': '所得總額',
        'numbers_of_samples': '樣本戶數',
        'disposable_income_sd': '可支配所得標準差'
    })) AS entry
    FROM budget_cells WHERE row_no = 5 AND col_no BETWEEN 1 AND 7
),
kindergarten_rows AS (
    SELECT book, sheet_no, row_no, stripped, TRY_CAST(substr(sheet_name, 1, 3) AS INTEGER) AS year,
        CASE sheet_name WHEN '102縣市' THEN 17 WHEN '109縣市' THEN 20 ELSE 18 END AS pupils
    FROM workbook_cells ANTI JOIN failed_sheets USING (book, sheet_no)
    WHERE file_name = '幼兒(稚)園概況表.xls' AND regexp_full_match(sheet_name, '10[2-9]縣市') AND col_no = 0
        AND IF(sheet_name = '102縣市', row_no BETWEEN 6 AND 30, row_no BETWEEN 7 AND 31)
),
kindergarten_wanted AS (
    SELECT *, unnest([2, 3, pupils, pupils + 1]) AS col_no,
        unnest(['total_school_nums', 'public_school_nums', 'total_children', 'public_children']) AS measure
    FROM kindergarten_rows
),
labor AS (
    SELECT book, file_year, contains(file_name, '婚姻') AS marital, rates,
        regexp_split_to_array(label, '[\s\p{Z}\x0B\x85]+')[2] AS spelled
    FROM labor_rows JOIN books USING (book) ANTI JOIN failed_sheets USING (book)
),
figures AS (
    SELECT w.book, 'budget' AS report, file_year AS year, w.stripped AS spelled, entry.key AS measure,
        IF(entry.key IN ('households', 'numbers_of_samples') AND number <> floor(number), NULL, number) AS figure
    FROM budget_wanted w
    LEFT JOIN budget_found f ON f.book = w.book AND f.stripped = w.stripped AND f.label = entry.value
    UNION ALL
    SELECT head.book, 'ownership', head.file_year, head.stripped, 'home_ownership_rate', cell.number
    FROM workbook_cells head
    LEFT JOIN (SELECT * FROM workbook_cells WHERE row_no = 16) cell USING (book, sheet_no, col_no)
    WHERE contains(head.file_name, '家庭住宅及主要設備概況按區域別分.xls') AND head.sheet_no <= 2
        AND head.row_no = 5 AND head.col_no BETWEEN 1 AND 7 AND head.book NOT IN (SELECT book FROM failed_sheets)
    UNION ALL
    SELECT book, 'kindergarten', year, w.stripped, measure, IF(number = floor(number), number, NULL)
    FROM kindergarten_wanted w LEFT JOIN workbook_cells USING (book, sheet_no, row_no, col_no)
    UNION ALL
    SELECT book, 'labor_marital', file_year, spelled, unnest([
        'total', 'male', 'female', 'never_married_total', 'never_married_male', 'never_married_female', 'married_total',
        'married_male', 'married_female', 'divorced_total', 'divorced_male', 'divorced_female'
    ]), unnest(rates)
    FROM labor WHERE marital
    UNION ALL
    SELECT book, 'labor_age', file_year, spelled, unnest([
        'age_15_19_male', 'age_15_19_female', 'age_20_24_male', 'age_20_24_female', 'age_25_29_male',
        'age_25_29_female', 'age_30_34_male', 'age_30_34_female', 'age_35_39_male', 'age_35_39_female',
        'age_40_44_male', 'age_40_44_female'
    ]), unnest(rates)
    FROM labor WHERE NOT marital
)
SELECT workbook_id, issued_on, report, year, IF(spelled = '桃園縣', '桃園市', spelled) AS area, measure, figure, spelled
FROM figures JOIN books USING (book)
WHERE year IS NOT NULL AND spelled <> ''
