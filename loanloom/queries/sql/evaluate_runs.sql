SELECT run_id, split_name, coalesce(n_rows, 0) AS n_rows, coalesce(n_defaults, 0) AS n_defaults,
    roc_auc, gini, avg_precision
FROM (SELECT run_id, unnest(['val', 'test']) AS split_name FROM model_runs)
LEFT JOIN {{ranking_metrics(split_margins)}} ON part.run_id = run_id AND part.split_name = split_name
