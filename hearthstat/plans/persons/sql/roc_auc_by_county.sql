-- The Mann-Whitney statistic, from mean ranks.
-- uses: person_scores
SELECT county, count(*) FILTER (have_child = 1) AS positives, count(*) FILTER (have_child = 0) AS negatives,
    (sum(have_child * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT *,
        rank() OVER (PARTITION BY county ORDER BY score)
        + (count(*) OVER (PARTITION BY county, score) - 1) / 2 AS mean_rank
    FROM person_scores
)
GROUP BY county
