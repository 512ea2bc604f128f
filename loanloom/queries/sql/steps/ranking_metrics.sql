-- ROC-AUC by rank sums, and average precision, for each `part` of rows with a margin and a label.
SELECT part, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_defaults,
    (sum(mid_rank) FILTER (label = 1) - n_defaults * (n_defaults + 1) / 2)
        / nullif(n_defaults * (n_rows - n_defaults), 0) AS roc_auc,
    2 * roc_auc - 1 AS gini,
    avg(precision_here) FILTER (label = 1) AS avg_precision
FROM (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
        avg(label) OVER (PARTITION BY part ORDER BY margin DESC) AS precision_here
    FROM $rows WINDOW upwards AS (PARTITION BY part ORDER BY margin))
GROUP BY part
