-- Shapley values by their definition: for every leaf, a weighted sum over all subsets of its other features.
-- uses: person_feature_cells, leaf_intervals, person_leaf_patterns
WITH subsets AS (
    SELECT tree_no, leaf_no, known, product(IF(known & bit > 0, 1, share)) AS unknown_share
    FROM (SELECT *, unnest(range(1 << depth)) AS known FROM leaf_intervals)
    GROUP BY ALL
),
leaf_phi AS (
    SELECT tree_no, leaf_no, pattern, feature, sum(
        gamma(bit_count(known) + 1) * gamma(depth - bit_count(known)) / gamma(depth + 1)
        * leaf_value * unknown_share * (IF(pattern & bit > 0, 1 / share, 0) - 1)
    ) AS phi
    FROM (SELECT *, unnest(range(1 << depth)) AS pattern FROM leaf_intervals) JOIN subsets USING (tree_no, leaf_no)
    WHERE known & bit = 0 AND known & pattern = known
    GROUP BY ALL
),
person_phi AS (
    SELECT person_sn, feature, sum(phi) AS phi
    FROM person_leaf_patterns JOIN leaf_phi USING (tree_no, leaf_no, pattern)
    GROUP BY ALL
)
SELECT person_sn, feature, feature_value, coalesce(phi, 0) AS phi, (
    SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
    FROM model_nodes leaf JOIN model_nodes root USING (tree_no) WHERE leaf.left_no = -1 AND root.node_no = 0
) AS base
FROM person_feature_cells LEFT JOIN person_phi USING (person_sn, feature)
