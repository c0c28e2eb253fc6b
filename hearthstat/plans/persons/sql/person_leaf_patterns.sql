-- For each person and leaf, the bits of the leaf's intervals that hold the person.
-- uses: person_feature_cells, leaf_intervals
SELECT person_sn, tree_no, leaf_no, leaf_value, depth,
    bit_or(IF(feature_value >= low AND feature_value < high, bit, 0)) AS pattern
FROM person_feature_cells JOIN leaf_intervals USING (feature)
GROUP BY ALL
