-- uses: person_attributions
SELECT feature, MAP {
    'age': '年紀',
    'education_cd': '教育程度',
    'living_type_cd': '原住民身分',
    'new_disability_category': '身心障礙',
    'low_type_cd': '中低收入戶',
    'having_house_type_cd': '是否有殼',
    'population_density': '人口密度',
    'aging_index': '老化指數',
    'social_increase_rate': '社會增加率',
    'house_price_income_ratio': '房價所得比',
    'unemployment_rate': '失業率',
    'public_children_ratio': '公幼生佔比',
    'child_care_cover_ratio': '托嬰比率',
    'female_labor_ratio': '女性勞動參與率'
}[feature] AS label, importance, CAST(row_number() OVER (ORDER BY importance, feature) AS INTEGER) AS position
FROM (SELECT feature, round(avg(abs(phi)), 4) AS importance FROM person_attributions GROUP BY feature)
