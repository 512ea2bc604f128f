SELECT * EXCLUDE (levels), coalesce(array_to_string(levels, '|'), '') AS level_list
FROM {{fitted_features}}
