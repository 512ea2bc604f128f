-- Every run's margin for each labelled application.
SELECT run_id, margin, target AS label
FROM {{scores(book_inputs)}} JOIN applications ON sk_id_curr = row_id WHERE target IN (0, 1)
