-- uses: workbook_figures
SELECT
    year, area AS county,
    max(figure) FILTER (measure = 'home_ownership_rate') AS home_ownership_rate
FROM workbook_figures
WHERE workbook_id IS NULL AND report = 'ownership'
GROUP BY year, area
