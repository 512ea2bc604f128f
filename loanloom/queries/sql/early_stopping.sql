WITH curve AS (
    SELECT part.run_id AS run_id, part.tree_no::INT AS round_no, roc_auc AS val_auc
    FROM {{ranking_metrics(staged_margins)}} WHERE roc_auc IS NOT NULL),
tracked AS (
    SELECT *, (SELECT round_no FROM curve WHERE run_id = c.run_id AND round_no <= c.round_no
        ORDER BY val_auc DESC, round_no LIMIT 1) AS best_so_far
    FROM curve c),
reached AS (
    SELECT * FROM tracked
    QUALIFY round_no <= coalesce(
        min(round_no) FILTER (round_no - best_so_far >= 50) OVER (PARTITION BY run_id), round_no))
SELECT run_id, round_no, val_auc, round_no = max(best_so_far) OVER (PARTITION BY run_id) AS is_best
FROM reached
