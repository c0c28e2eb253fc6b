-- uses: person_scores
WITH counts AS (
    SELECT count(*) AS persons, count(*) FILTER (have_child = predicted) AS correct, sum(have_child) AS positives,
        sum(predicted) AS called, sum(have_child * predicted) AS hits, sum(have_child * mean_rank) AS rank_sum
    FROM (
        SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mean_rank
        FROM person_scores
    )
)
SELECT unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric, round_even(unnest([
    1e4 * correct / persons,
    coalesce(1e4 * hits / nullif(called, 0), 0),
    coalesce(1e4 * hits / nullif(positives, 0), 0),
    coalesce(2e4 * hits / nullif(positives + called, 0), 0),
    1e4 * (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (persons - positives), 0)
]), 0) / 1e4 AS metric_value
FROM counts
WHERE persons > 0
