-- For each leaf of the current run and feature above it: the interval that leads there, the share
-- of cover that its splits pass on, and a bit that stands for the feature in sets.
WITH RECURSIVE nodes AS (SELECT * FROM model_nodes JOIN {{current_run}} USING (run_id)),
edges AS (
    SELECT p.tree_no, p.node_no AS parent, c.node_no AS child, p.feature_no, c.cover / p.cover AS share,
        if(c.node_no = p.left_node, '-inf'::DOUBLE, p.threshold) AS above,
        if(c.node_no = p.left_node, p.threshold, 'inf'::DOUBLE) AS up_to
    FROM nodes p JOIN nodes c ON c.tree_no = p.tree_no AND c.node_no IN (p.left_node, p.right_node)),
paths AS (
    SELECT node_no AS leaf, leaf_value, e.* FROM nodes n
    JOIN edges e ON e.tree_no = n.tree_no AND child = node_no WHERE n.feature_no = -1
    UNION ALL
    SELECT leaf, leaf_value, e.* FROM paths p JOIN edges e ON e.tree_no = p.tree_no AND e.child = p.parent)
SELECT dense_rank() OVER (ORDER BY tree_no, leaf) AS leaf_id, leaf_value, feature_no,
    max(above) AS above, min(up_to) AS up_to, product(share) AS share,
    1 << (row_number() OVER (PARTITION BY tree_no, leaf ORDER BY feature_no) - 1) AS bit,
    count(*) OVER (PARTITION BY tree_no, leaf)::INT AS n_players
FROM paths GROUP BY tree_no, leaf, leaf_value, feature_no
