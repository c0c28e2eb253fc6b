-- uses: person_attributions, person_features
SELECT *, CAST(
    row_number() OVER (PARTITION BY county, town ORDER BY round(mean_abs_phi, 9) DESC, feature) AS INTEGER
) AS feature_rank
FROM (
    SELECT county, town, feature, count(*) AS persons, avg(feature_value) AS mean_value, avg(phi) AS mean_phi,
        avg(abs(phi)) AS mean_abs_phi, min(phi) AS min_phi, max(phi) AS max_phi
    FROM person_attributions JOIN person_features USING (person_sn)
    GROUP BY ALL
)
