SELECT row_number() OVER downwards AS point_no, default_probability AS cutoff,
    (sum(count(*)) OVER downwards)::BIGINT AS n_flagged,
    (sum(sum(target)) OVER downwards)::BIGINT AS n_defaults_flagged,
    n_defaults_flagged / nullif(sum(sum(target)) OVER (), 0) AS true_positive_rate,
    (n_flagged - n_defaults_flagged) / nullif(sum(sum(1 - target)) OVER (), 0) AS false_positive_rate,
    n_defaults_flagged / n_flagged AS flagged_default_rate
FROM {{predict_probability}} JOIN {{stratified_split}} USING (sk_id_curr) WHERE split_name = 'test'
GROUP BY margin, default_probability WINDOW downwards AS (ORDER BY margin DESC)
