SELECT part.week_start, part.model_run_id, n_requests, coalesce(n_rows, 0) AS n_judged,
    coalesce(n_defaults, 0) AS n_defaults, mean_probability, default_rate, roc_auc, gini, avg_precision
FROM (SELECT part, count(*) AS n_requests FROM {{weekly_served_scores}} GROUP BY part)
LEFT JOIN {{ranking_metrics(judged_served_scores)}} USING (part)
LEFT JOIN (
    SELECT part, avg(margin) AS mean_probability, avg(label) AS default_rate
    FROM {{judged_served_scores}} GROUP BY part) USING (part)
