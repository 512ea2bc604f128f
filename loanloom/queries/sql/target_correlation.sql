WITH pairs AS (
    SELECT column_name, num_value, label FROM {{feature_cells}} WHERE column_name != 'target'
    UNION ALL SELECT 'sk_id_curr', sk_id_curr - min(sk_id_curr) OVER (), target FROM applications)
SELECT column_name, count(*) AS n_pairs, abs(corr(num_value, label)) AS abs_corr,
    row_number() OVER (ORDER BY round(abs_corr, 9) DESC, column_name)::INT AS corr_rank
FROM pairs WHERE label IN (0, 1) AND num_value IS NOT NULL
GROUP BY column_name HAVING count(DISTINCT num_value) > 1 AND count(DISTINCT label) > 1
