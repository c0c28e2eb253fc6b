SELECT feature, count(*) AS splits, avg(gain) AS mean_gain,
    CAST(row_number() OVER (ORDER BY avg(gain) DESC, feature) AS INTEGER) AS feature_rank
FROM model_nodes
WHERE left_no <> -1
GROUP BY feature
