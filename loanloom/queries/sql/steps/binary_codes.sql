-- The code of each level of the four binary columns among some training cells, and the mode's.
SELECT *, first(code) OVER (PARTITION BY column_name ORDER BY n_rows DESC, code) AS mode_code
FROM (
    SELECT column_name, text_value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY column_name ORDER BY text_value)::INT - 1 AS code
    FROM $rows
    WHERE column_name IN ('code_gender', 'flag_own_car', 'flag_own_realty', 'emergencystate_mode')
        AND text_value IS NOT NULL
    GROUP BY column_name, text_value)
