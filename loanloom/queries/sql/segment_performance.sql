SELECT part[1] AS segment_by, part[2] AS segment_name, n_rows, n_defaults,
    avg(default_probability) AS mean_probability, roc_auc
FROM {{ranking_metrics(segment_margins)}} JOIN {{segment_margins}} USING (part)
GROUP BY ALL
