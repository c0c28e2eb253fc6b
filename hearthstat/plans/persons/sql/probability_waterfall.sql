-- uses: person_attributions, person_scores
SELECT person_sn, CAST(step AS INTEGER) AS step, item, measure, round(100 * amount, 2) AS percent_points
FROM (
    SELECT DISTINCT person_sn, 0 AS step, '全樣本平均值' AS item, 'absolute' AS measure, 1 / (1 + exp(-base)) AS amount
    FROM person_attributions
    UNION ALL
    SELECT person_sn, row_number() OVER (PARTITION BY person_sn ORDER BY round(phi, 9) DESC, feature), feature,
        'relative', 1 / (1 + exp(-base - phi)) - 1 / (1 + exp(-base))
    FROM person_attributions
    UNION ALL
    SELECT person_sn, 15, '最終預測結果', 'total', score FROM person_scores
)
