SELECT * FROM {{valid_requests}} JOIN {{current_scores(request_inputs)}} ON row_id = request_id
