-- The clean cells of the train split, in the columns that are at most 60% missing there.
SELECT * FROM {{clean_cells(feature_cells)}} JOIN {{stratified_split}} USING (sk_id_curr)
WHERE split_name = 'train' AND column_name != 'target'
QUALIFY avg((num_value IS NULL AND text_value IS NULL)::INT) OVER (PARTITION BY column_name) <= 0.6
