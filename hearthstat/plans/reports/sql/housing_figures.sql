-- The reported cells of the housing files; entry numbers the quarters that a file reports.
-- uses: big5_characters
WITH housing_texts AS (
    SELECT file_name, string_agg(coalesce(glyph, chr(CAST('0x' || code AS INTEGER))), '' ORDER BY place) AS text
    FROM (
        SELECT file_name, unnest(codes) AS code, generate_subscripts(codes, 1) AS place
        FROM (SELECT file_name, regexp_extract_all(hex(content), '[89A-F]...|..') AS codes FROM housing_files)
    ) LEFT JOIN big5_characters USING (code)
    GROUP BY file_name
),
records AS (
    SELECT file_name, string_split(lines[1], ',') AS headers, string_split(unnest(lines[2:]), ',') AS fields
    FROM (SELECT file_name, string_split(text, chr(13) || chr(10)) AS lines FROM housing_texts)
),
cells AS (
    SELECT file_name, string_split(fields[list_position(headers, '年度季別')], 'Q') AS period,
        unnest(headers) AS header, unnest(fields) AS field
    FROM records
)
SELECT file_name, CAST(period[1] AS INTEGER) AS year, CAST(period[2] AS INTEGER) AS season,
    replace(header, '台', '臺') AS city,
    CASE WHEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') THEN CAST(field AS DECIMAL(18, 8)) END AS figure,
    dense_rank() OVER (PARTITION BY file_name ORDER BY year, season) AS entry
FROM cells
WHERE len(period) = 2 AND header <> '年度季別' AND field IS DISTINCT FROM '---'
