-- uses: workbook_figures
SELECT
    year, area AS county,
    CAST(max(figure) FILTER (measure = 'total_school_nums') AS BIGINT) AS total_school_nums,
    CAST(max(figure) FILTER (measure = 'public_school_nums') AS BIGINT) AS public_school_nums,
    CAST(max(figure) FILTER (measure = 'total_children') AS BIGINT) AS total_children,
    CAST(max(figure) FILTER (measure = 'public_children') AS BIGINT) AS public_children
FROM workbook_figures
WHERE workbook_id IS NULL AND report = 'kindergarten'
GROUP BY year, area
