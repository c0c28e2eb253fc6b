-- uses: failed_sheets
SELECT * EXCLUDE (book) FROM failed_sheets WHERE workbook_id IS NOT NULL
