SELECT run_id FROM {{deployments}} WHERE age = 1
