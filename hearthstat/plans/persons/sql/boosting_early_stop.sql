-- uses: person_features, person_leaf_patterns
WITH margins AS (
    SELECT person_sn, tree_no + 1 AS round_no, sum(leaf_value) OVER (PARTITION BY person_sn ORDER BY tree_no) AS margin
    FROM person_leaf_patterns WHERE bit_count(pattern) = depth
),
losses AS (
    SELECT round_no, avg(ln(1 + exp(IF(have_child = 1, -margin, margin)))) AS log_loss
    FROM margins JOIN person_features USING (person_sn) GROUP BY round_no
)
SELECT *, bool_or(round_no - best_round >= 20) OVER (ORDER BY round_no) AS stopped
FROM (SELECT *, arg_min(round_no, (log_loss, round_no)) OVER (ORDER BY round_no) AS best_round FROM losses)
