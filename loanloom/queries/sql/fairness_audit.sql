WITH judged AS (
    SELECT label, (risk_band = 'HIGH')::INT AS flagged, unnest(['gender', 'age']) AS attribute,
        unnest([code_gender, (floor(-days_birth / 3650) * 10)::BIGINT::VARCHAR]) AS level
    FROM {{scored_applications}} WHERE label IS NOT NULL)
SELECT attribute, coalesce(level, 'Unknown') AS group_name, count(*) AS n_rows,
    count(*) FILTER (label = 1) AS n_defaults, avg(flagged) AS flag_rate,
    avg(flagged) FILTER (label = 1) AS true_positive_rate,
    avg(flagged) FILTER (label = 0) AS false_positive_rate,
    flag_rate - (SELECT avg(flagged) FROM judged) AS flag_rate_gap,
    true_positive_rate - (SELECT avg(flagged) FROM judged WHERE label = 1) AS tpr_gap,
    false_positive_rate - (SELECT avg(flagged) FROM judged WHERE label = 0) AS fpr_gap
FROM judged GROUP BY attribute, group_name
