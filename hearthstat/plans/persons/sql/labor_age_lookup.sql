-- uses: labor_force_participation_rate
SELECT area AS county, CAST(age AS INTEGER) AS age,
    CASE WHEN age < 20 THEN age_15_19_female WHEN age < 25 THEN age_20_24_female WHEN age < 30 THEN age_25_29_female
        WHEN age < 35 THEN age_30_34_female WHEN age < 40 THEN age_35_39_female ELSE age_40_44_female
    END AS female_labor_ratio
FROM range(15, 45) ages (age)
LEFT JOIN (SELECT *, unnest(range(15, 45)) AS age FROM labor_force_participation_rate WHERE year = 108) USING (age)
