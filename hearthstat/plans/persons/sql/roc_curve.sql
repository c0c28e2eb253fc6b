-- uses: person_scores
WITH steps AS (
    SELECT score, count(*) FILTER (have_child = 0) AS negatives, count(*) FILTER (have_child = 1) AS positives
    FROM person_scores GROUP BY score
),
points AS (
    SELECT CAST(sum(negatives) OVER downwards AS BIGINT) AS false_positives,
        CAST(sum(positives) OVER downwards AS BIGINT) AS true_positives, score AS threshold
    FROM steps
    WINDOW downwards AS (ORDER BY score DESC)
    QUALIFY row_number() OVER downwards = 1
        OR negatives IS DISTINCT FROM lead(negatives) OVER downwards
        OR positives IS DISTINCT FROM lead(positives) OVER downwards
    UNION ALL
    SELECT 0, 0, max(score) + 1 FROM steps HAVING count(*) > 0
)
SELECT *, false_positives / nullif(max(false_positives) OVER (), 0) AS fpr,
    true_positives / nullif(max(true_positives) OVER (), 0) AS tpr
FROM points
