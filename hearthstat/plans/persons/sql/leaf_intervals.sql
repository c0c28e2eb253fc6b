-- For each leaf and each feature on its path: the interval [low, high) that leads to the leaf, and the share of
-- the training rows that follows it. A tree that is a single leaf is given an interval that holds every age.
WITH RECURSIVE climb AS (
    SELECT tree_no, node_no AS leaf_no, leaf_value, node_no, IF(node_no = 0, 'age', NULL) AS feature,
        '-inf'::DOUBLE AS low, 'inf'::DOUBLE AS high, 1::DOUBLE AS share, cover
    FROM model_nodes WHERE left_no = -1
    UNION ALL
    SELECT c.tree_no, leaf_no, c.leaf_value, p.node_no, p.feature,
        IF(p.right_no = c.node_no, p.threshold, '-inf'::DOUBLE), IF(p.left_no = c.node_no, p.threshold, 'inf'::DOUBLE),
        c.cover / p.cover, p.cover
    FROM climb c JOIN model_nodes p ON p.tree_no = c.tree_no AND c.node_no IN (p.left_no, p.right_no)
)
SELECT tree_no, leaf_no, leaf_value, feature, max(low) AS low, min(high) AS high, product(share) AS share,
    1 << (row_number() OVER (PARTITION BY tree_no, leaf_no ORDER BY feature) - 1) AS bit,
    count(*) OVER (PARTITION BY tree_no, leaf_no) AS depth
FROM climb
WHERE feature IS NOT NULL
GROUP BY tree_no, leaf_no, leaf_value, feature
