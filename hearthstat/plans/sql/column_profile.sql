SELECT table_name, column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type,
    row_count, non_null
FROM (
    SELECT 'simulation' AS table_name, (SELECT count(*) FROM simulation) AS row_count, *
    FROM (SELECT count(COLUMNS(*)) FROM simulation) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE simulation) USING (column_name)
    UNION ALL
    SELECT 'demographic' AS table_name, (SELECT count(*) FROM demographic) AS row_count, *
    FROM (SELECT count(COLUMNS(*)) FROM demographic) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE demographic) USING (column_name)
    UNION ALL
    SELECT 'real_price_immovables' AS table_name, (SELECT count(*) FROM real_price_immovables) AS row_count, *
    FROM (SELECT count(COLUMNS(*)) FROM real_price_immovables) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE real_price_immovables) USING (column_name)
)
