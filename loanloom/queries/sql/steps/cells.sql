-- A table of applications in long form, with each column's position and kind.
WITH layout AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text, row_number() OVER () AS position
    FROM (DESCRIBE SELECT * FROM $rows))
SELECT sk_id_curr, label, column_name, position, is_text,
    if(is_text OR cell LIKE '%nan', NULL, cell)::DOUBLE AS num_value, if(is_text, cell, NULL) AS text_value
FROM (SELECT sk_id_curr, target AS label, COLUMNS(* EXCLUDE (sk_id_curr))::VARCHAR FROM $rows)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, label))))
JOIN layout USING (column_name)
