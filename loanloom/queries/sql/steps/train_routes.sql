-- The leaf of each of the current run's trees that each train row reaches.
SELECT row_id, target, base_margin, tree_no, node_no
FROM {{leaves_reached(book_inputs)}} JOIN {{current_run}} USING (run_id) JOIN model_runs USING (run_id)
JOIN {{stratified_split}} ON sk_id_curr = row_id WHERE split_name = 'train'
