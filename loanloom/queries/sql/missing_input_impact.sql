SELECT part AS scenario, coalesce(n_rows, 0) AS n_rows, roc_auc,
    avg(default_probability) AS mean_probability, avg(change) AS mean_abs_change,
    count(*) FILTER (moved) AS n_band_changes
FROM (SELECT unnest(['complete', 'no_outside_scores', 'no_history', 'neither']) AS part)
LEFT JOIN {{ranking_metrics(scenario_margins)}} USING (part)
LEFT JOIN {{scenario_margins}} USING (part)
GROUP BY ALL
