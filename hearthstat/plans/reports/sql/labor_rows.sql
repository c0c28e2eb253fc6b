-- The rows of the labour reports that have all 13 cells, as a list in column order.
-- uses: workbook_cells
SELECT book, list(cell_text ORDER BY col_no)[1] AS label, list(number ORDER BY col_no)[2:] AS rates
FROM workbook_cells
WHERE sheet_no = 0 AND row_no >= 12 AND (
    regexp_full_match(file_name, '10[2-9]年婚姻狀況別勞動力參與率\.xls') AND col_no <= 12
    OR regexp_full_match(file_name, '10[2-9]年年齡組別勞動力參與率\.xls')
        AND col_no IN (1, 9, 10, 13, 14, 19, 20, 22, 23, 28, 29, 31, 32))
GROUP BY book, row_no
HAVING count(*) = 13
