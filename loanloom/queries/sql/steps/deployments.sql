-- The runs that serve, numbered from the current one backwards.
SELECT *, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS age
FROM model_runs WHERE experiment = 'loan_default'
