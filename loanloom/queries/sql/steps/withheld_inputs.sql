-- The inputs of the labelled applications under each scenario of missing inputs.
SELECT {'id': sk_id_curr, 'scenario': scenario} AS row_id, column_name, num_value, text_value
FROM (
    SELECT *, unnest(['complete', 'no_outside_scores', 'no_history', 'neither']) AS scenario
    FROM {{clean_cells(feature_cells)}} WHERE label IN (0, 1))
WHERE NOT (scenario IN ('no_outside_scores', 'neither') AND starts_with(column_name, 'ext_source_'))
    AND NOT (scenario IN ('no_history', 'neither')
        AND regexp_matches(column_name, '^(bureau|prev|inst|pos|cc)_'))
