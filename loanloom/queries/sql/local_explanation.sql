SELECT row_id AS sk_id_curr, driver_rank, feature_name, feature_value AS preprocessed_value, shap_value
FROM {{attributions(book_inputs)}} WHERE driver_rank <= 10
