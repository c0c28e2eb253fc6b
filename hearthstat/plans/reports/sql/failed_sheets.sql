-- The sheets of all workbooks that fail their layout check.
-- uses: workbook_cells, labor_rows
WITH books AS (SELECT DISTINCT book, workbook_id, file_name FROM workbook_cells),
ownership AS (
    SELECT *, unnest([0, 1, 2]) AS sheet_no FROM books
    WHERE contains(file_name, '家庭住宅及主要設備概況按區域別分.xls')
),
kindergarten AS (
    SELECT DISTINCT book, workbook_id, file_name, sheet_no, IF(sheet_name = '102縣市', 30, 31) AS last_row
    FROM workbook_cells
    WHERE file_name = '幼兒(稚)園概況表.xls' AND regexp_full_match(sheet_name, '10[2-9]縣市')
)
SELECT s.book, s.workbook_id, s.sheet_no, s.file_name, 'anchor_label' AS check_name, c.cell_text AS found
FROM ownership s
LEFT JOIN workbook_cells c ON c.book = s.book AND c.sheet_no = s.sheet_no AND c.row_no = 16 AND c.col_no = 0
WHERE contains(c.cell_text, '自有(戶內經常居住成員所擁有)') IS NOT TRUE
UNION ALL
SELECT s.book, s.workbook_id, s.sheet_no, s.file_name, 'last_label', c.stripped
FROM kindergarten s
LEFT JOIN workbook_cells c ON c.book = s.book AND c.sheet_no = s.sheet_no AND c.row_no = s.last_row AND c.col_no = 0
WHERE c.stripped IS DISTINCT FROM '連江縣'
UNION ALL
SELECT book, workbook_id, 0, file_name, 'row_count', CAST(count(label) AS VARCHAR)
FROM books LEFT JOIN labor_rows USING (book)
WHERE regexp_full_match(file_name, '10[2-9]年(婚姻狀況|年齡組)別勞動力參與率\.xls')
GROUP BY book, workbook_id, file_name
HAVING count(label) <> 25
