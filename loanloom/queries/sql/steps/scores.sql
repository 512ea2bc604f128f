-- Every run's score for each row of some model inputs.
SELECT row_id, run_id, base_margin + sum(leaf_value ORDER BY tree_no) AS margin,
    1 / (1 + exp(-margin)) AS default_probability,
    CASE WHEN default_probability < 0.05 THEN 'LOW' WHEN default_probability < 0.15 THEN 'MEDIUM'
        ELSE 'HIGH' END AS risk_band
FROM {{leaves_reached($rows)}} JOIN model_runs USING (run_id) GROUP BY row_id, run_id, base_margin
