WITH reasons AS (
    SELECT *, driver_rank = min(driver_rank) OVER (PARTITION BY sk_id_curr) AS is_main
    FROM {{local_explanation}} WHERE shap_value > 0),
banded AS (
    SELECT sk_id_curr, risk_band, count(*) OVER (PARTITION BY risk_band) AS band_size
    FROM {{predict_probability}})
SELECT risk_band, feature_name, count(*) AS n_as_reason, count(*) FILTER (is_main) AS n_as_main_reason,
    count(*) / band_size AS reason_share, avg(shap_value) AS mean_shap
FROM reasons JOIN banded USING (sk_id_curr) GROUP BY risk_band, feature_name, band_size
