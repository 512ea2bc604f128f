SELECT *, if(target IN (0, 1), target, NULL) AS label
FROM applications JOIN {{predict_probability}} USING (sk_id_curr)
