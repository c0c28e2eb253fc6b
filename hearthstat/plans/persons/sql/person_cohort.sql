SELECT DISTINCT
    person_sn, IF(child_cnt > 0, 1, 0) AS have_child,
    IF(length(addr_village_cd) = 11, addr_village_cd, '0' || addr_village_cd) AS addr_village_cd,
    CAST(year + 1911 - year(birthday_date) AS INTEGER) AS age, education_cd, living_type_cd, new_disability_category,
    CASE WHEN low_type_cd IN ('L', 'M') THEN 1 WHEN low_type_cd = 'N' THEN 0 END AS low_type_cd,
    CASE WHEN having_house_type_cd IN ('A', 'C1', 'C2', 'D1', 'D2', 'E', 'F') THEN 1
        WHEN having_house_type_cd = 'B' THEN 0 END AS having_house_type_cd
FROM simulation s
WHERE year = 108 AND gender_cd = 2 AND marriage_cd = 2 AND age BETWEEN 18 AND 40
    AND child_cnt IS NOT NULL AND education_cd <> 6 AND s.having_house_type_cd <> '99'
