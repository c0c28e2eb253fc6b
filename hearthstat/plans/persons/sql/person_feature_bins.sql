-- uses: person_features, person_feature_cells
-- Exact weighted quantiles. The job's sketch gives the same up to 16,384 different values of a feature.
WITH weighted AS (
    SELECT person_sn,
        if(have_child = 1, count_if(have_child = 0) OVER () / count_if(have_child = 1) OVER (), 1) AS weight
    FROM person_features
), by_value AS (
    SELECT feature, feature_value, count(*) AS persons, sum(weight) / (SELECT sum(weight) FROM weighted) AS share
    FROM person_feature_cells JOIN weighted USING (person_sn)
    GROUP BY ALL
), running AS (
    SELECT *, sum(share) OVER along AS up_to, count(*) OVER (PARTITION BY feature) AS value_count,
        coalesce(sum(share) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
        feature_value / 2 + lead(feature_value) OVER along / 2 AS middle
    FROM by_value
    WINDOW along AS (PARTITION BY feature ORDER BY feature_value)
), cut AS (
    SELECT *, if(value_count <= 256 OR floor(256 * below) < least(floor(256 * up_to), 255), middle, NULL) AS edge
    FROM running
), binned AS (
    SELECT *, count(edge) OVER earlier AS bin, max(edge) OVER earlier AS low
    FROM cut
    WINDOW earlier AS (PARTITION BY feature ORDER BY feature_value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feature, CAST(bin AS INTEGER) AS bin, low, max(edge) AS high, CAST(sum(persons) AS BIGINT) AS persons,
    sum(share) AS weight_share
FROM binned
GROUP BY ALL
