SELECT replace(v_id, '-', '') AS addr_village_cd, county, town, village, column2 AS population
FROM demographic
WHERE info_time = '108Y'
