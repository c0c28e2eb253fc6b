-- uses: workbook_figures
SELECT report, year, area, measure, figure, workbook_id, issued_on,
    max(IF(workbook_id IS NULL, figure, NULL)) OVER indicator AS original_figure
FROM workbook_figures
WINDOW indicator AS (PARTITION BY report, year, area, measure)
QUALIFY row_number() OVER (indicator ORDER BY issued_on DESC NULLS LAST, workbook_id DESC) = 1
