SELECT * FROM {{scores($rows)}} JOIN {{current_run}} USING (run_id)
