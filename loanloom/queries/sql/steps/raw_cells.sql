-- The cells of the accepted records, null where a cell is missing.
SELECT file_id, file_name, line_no, column_name,
    if(cell IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, cell) AS cell,
    if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
        TRY_CAST(cell AS DOUBLE), NULL) AS number
FROM (
    SELECT file_id, file_name, line_no, unnest(header) AS column_name, unnest(fields) AS cell
    FROM {{csv_records}} WHERE NOT is_rejected)
