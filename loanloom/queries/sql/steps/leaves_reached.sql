-- The leaf in which each row of some model inputs ends, in every tree of every run.
WITH RECURSIVE walk AS (
    SELECT row_id, n.* FROM (SELECT DISTINCT row_id FROM $rows) JOIN model_nodes n ON node_no = 0
    UNION ALL
    SELECT row_id, n.* FROM walk w
    JOIN {{encoded($rows)}} USING (row_id, run_id, feature_no)
    JOIN model_nodes n ON n.run_id = w.run_id AND n.tree_no = w.tree_no
        AND n.node_no = if(feature_value <= w.threshold, w.left_node, w.right_node))
SELECT row_id, run_id, tree_no, node_no, leaf_value FROM walk WHERE feature_no = -1
