-- uses: reissued_figures
SELECT report, year, area, measure, figure, workbook_id, issued_on
FROM reissued_figures
QUALIFY row_number() OVER (PARTITION BY report, year, area, measure ORDER BY issued_on DESC, workbook_id DESC) = 1
