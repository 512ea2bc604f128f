WITH pulls AS (
    SELECT row_id,
        CASE regexp_extract(input_column, '^(bureau|prev|inst|pos|cc|ext_source)_', 1)
            WHEN 'bureau' THEN 'bureau'
            WHEN 'prev' THEN 'previous_applications'
            WHEN 'inst' THEN 'installments_payments'
            WHEN 'pos' THEN 'pos_cash_balance'
            WHEN 'cc' THEN 'credit_card_balance'
            WHEN 'ext_source' THEN 'outside_scores'
            ELSE 'applications'
        END AS source_name,
        count(*)::INT AS n_features, sum(shap_value) AS pull
    FROM {{attributions(book_inputs)}}
    JOIN model_features USING (feature_no) JOIN {{current_run}} USING (run_id)
    GROUP BY ALL)
SELECT source_name, n_features, avg(abs(pull)) AS mean_abs_shap, avg(pull) AS mean_shap
FROM pulls GROUP BY ALL
