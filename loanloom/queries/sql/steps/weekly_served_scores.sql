-- Each scored request with the week in which it was sent and the run that served it.
SELECT request_id, sent_at, sk_id_curr, default_probability AS margin,
    {'week_start': date_trunc('week', sent_at)::DATE, 'model_run_id': model_run_id} AS part
FROM {{scores_as_of_arrival}} s JOIN {{valid_requests}} USING (request_id) WHERE s.outcome = 'scored'
