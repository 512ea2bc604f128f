WITH cuts AS (
    SELECT feature_no, list(DISTINCT threshold) AS thresholds
    FROM model_nodes JOIN {{current_run}} USING (run_id) GROUP BY feature_no)
SELECT feature_no, len(list_filter(thresholds, lambda t: t < feature_value))::INT AS interval_no,
    feature_name, count(*) AS n_applications, min(feature_value) AS min_value,
    max(feature_value) AS max_value, avg(shap_value) AS mean_shap
FROM {{attributions(book_inputs)}} JOIN cuts USING (feature_no)
GROUP BY feature_no, interval_no, feature_name
