-- The distinct cells of all workbooks. Originals have no workbook_id; book tells all workbooks apart.
SELECT
    coalesce(CAST(workbook_id AS VARCHAR), file_name) AS book, *,
    TRY_CAST(regexp_extract(file_name, '^[0-9]{3}') AS INTEGER) AS file_year,
    regexp_replace(cell_text, '[\s\p{Z}\x0B\x85]', '', 'g') AS stripped,
    CASE WHEN regexp_full_match(cell_text, '-?[0-9]+(\.[0-9]+)?') THEN CAST(cell_text AS DOUBLE) END AS number
FROM (SELECT * FROM report_reissues UNION BY NAME SELECT * FROM report_cells)
