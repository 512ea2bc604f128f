SELECT {'run_id': run_id, 'split_name': split_name} AS part, margin, target AS label
FROM {{scores(book_inputs)}} JOIN {{stratified_split}} ON sk_id_curr = row_id
