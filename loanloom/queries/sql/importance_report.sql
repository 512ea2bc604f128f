SELECT row_number() OVER (ORDER BY mean_abs_shap DESC, feature_no)::INT AS importance_rank,
    feature_name, mean_abs_shap,
    coalesce(floor(mean_abs_shap / nullif(max(mean_abs_shap) OVER (), 0) * 30), 0)::INT AS bar_length,
    (SELECT run_id FROM {{current_run}}) AS model_run_id
FROM (
    SELECT feature_no, feature_name, avg(abs(shap_value)) AS mean_abs_shap
    FROM {{attributions(book_inputs)}} JOIN {{stratified_split}} ON sk_id_curr = row_id
    WHERE split_name = 'test' GROUP BY ALL)
QUALIFY importance_rank <= 20
