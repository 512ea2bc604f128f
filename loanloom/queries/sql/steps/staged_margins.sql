SELECT {'run_id': run_id, 'tree_no': tree_no} AS part, target AS label,
    sum(leaf_value) OVER (PARTITION BY run_id, row_id ORDER BY tree_no) AS margin
FROM {{leaves_reached(book_inputs)}} JOIN {{stratified_split}} ON sk_id_curr = row_id
WHERE split_name = 'val'
