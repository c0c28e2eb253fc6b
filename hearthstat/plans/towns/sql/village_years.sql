-- Village rows with an integer year and a full town code.
SELECT CAST(rtrim(info_time, 'Y') AS INTEGER) AS year,
    * REPLACE (IF(length(town_id) = 7, '0' || town_id, town_id) AS town_id)
FROM demographic
