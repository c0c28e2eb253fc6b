-- uses: workbook_figures
SELECT
    year, area,
    max(figure) FILTER (measure = 'total') AS total,
    max(figure) FILTER (measure = 'male') AS male,
    max(figure) FILTER (measure = 'female') AS female,
    max(figure) FILTER (measure = 'never_married_total') AS never_married_total,
    max(figure) FILTER (measure = 'never_married_male') AS never_married_male,
    max(figure) FILTER (measure = 'never_married_female') AS never_married_female,
    max(figure) FILTER (measure = 'married_total') AS married_total,
    max(figure) FILTER (measure = 'married_male') AS married_male,
    max(figure) FILTER (measure = 'married_female') AS married_female,
    max(figure) FILTER (measure = 'divorced_total') AS divorced_total,
    max(figure) FILTER (measure = 'divorced_male') AS divorced_male,
    max(figure) FILTER (measure = 'divorced_female') AS divorced_female,
    max(figure) FILTER (measure = 'age_15_19_male') AS age_15_19_male,
    max(figure) FILTER (measure = 'age_15_19_female') AS age_15_19_female,
    max(figure) FILTER (measure = 'age_20_24_male') AS age_20_24_male,
    max(figure) FILTER (measure = 'age_20_24_female') AS age_20_24_female,
    max(figure) FILTER (measure = 'age_25_29_male') AS age_25_29_male,
    max(figure) FILTER (measure = 'age_25_29_female') AS age_25_29_female,
    max(figure) FILTER (measure = 'age_30_34_male') AS age_30_34_male,
    max(figure) FILTER (measure = 'age_30_34_female') AS age_30_34_female,
    max(figure) FILTER (measure = 'age_35_39_male') AS age_35_39_male,
    max(figure) FILTER (measure = 'age_35_39_female') AS age_35_39_female,
    max(figure) FILTER (measure = 'age_40_44_male') AS age_40_44_male,
    max(figure) FILTER (measure = 'age_40_44_female') AS age_40_44_female
FROM workbook_figures
WHERE workbook_id IS NULL
    AND year IN (SELECT year FROM workbook_figures WHERE workbook_id IS NULL AND report = 'labor_age')
GROUP BY year, area, spelled
HAVING bool_or(report = 'labor_marital')
