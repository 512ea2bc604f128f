WITH served AS (
    SELECT request_id,
        (SELECT arg_min(run_id, age) FROM {{deployments}} WHERE started_at <= received_at) AS model_run_id
    FROM {{valid_requests}})
SELECT request_id, if(model_run_id IS NULL, 'no_model', 'scored') AS outcome, model_run_id,
    default_probability, risk_band
FROM served LEFT JOIN {{scores(request_inputs)}} ON row_id = request_id AND run_id = model_run_id
