-- uses: workbook_figures
SELECT * EXCLUDE (spelled) FROM workbook_figures WHERE workbook_id IS NOT NULL
