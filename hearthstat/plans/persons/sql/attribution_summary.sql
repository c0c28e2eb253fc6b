-- uses: person_attributions
SELECT feature, CAST(IF(low = high, 0, least(floor(10 * (feature_value - low) / (high - low)), 9)) AS INTEGER) AS bin,
    count(*) AS persons, avg(feature_value) AS mean_value,
    avg(phi) AS mean_phi, min(phi) AS min_phi, max(phi) AS max_phi
FROM person_attributions JOIN (
    SELECT feature, min(feature_value) AS low, max(feature_value) AS high FROM person_attributions GROUP BY feature
) USING (feature)
GROUP BY ALL
