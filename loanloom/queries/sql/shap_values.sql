WITH expected AS (
    SELECT base_margin, sum(leaf_value * cover) / max(cover) AS worth
    FROM model_nodes JOIN {{current_run}} USING (run_id) JOIN model_runs USING (run_id)
    GROUP BY base_margin, tree_no)
SELECT row_id AS sk_id_curr, feature_no, feature_name, shap_value,
    (SELECT first(base_margin) + sum(worth) FROM expected) AS bias
FROM {{attributions(book_inputs)}} WHERE is_used
