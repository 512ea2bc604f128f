WITH numbers AS (
    SELECT * FROM {{raw_cells}}
    WINDOW own AS (PARTITION BY file_id, column_name)
    QUALIFY count(cell) OVER own = count(number) OVER own AND number IS NOT NULL),
correlations AS (
    SELECT file_id, x.column_name, abs(corr(x.number, y.number)) AS abs_corr
    FROM numbers x JOIN numbers y USING (file_id, line_no) WHERE y.column_name = 'target'
    GROUP BY file_id, x.column_name HAVING count(DISTINCT x.number) > 1 AND count(DISTINCT y.number) > 1),
sizes AS (SELECT file_id, count(*) FILTER (NOT is_rejected) AS n FROM {{csv_records}} GROUP BY file_id),
names AS (
    SELECT file_id, file_name, trim(unnest(string_split(lower(line_text), ',')), '"') AS column_name
    FROM csv_lines WHERE line_no = 0),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_id ORDER BY round(abs_corr, 9) DESC NULLS LAST, column_name)::INT AS place
    FROM names LEFT JOIN correlations USING (file_id, column_name) LEFT JOIN sizes USING (file_id)
    WHERE column_name != 'target')
SELECT file_id, column_name, file_name, coalesce(n, 0) AS n_records,
    file_id IN (SELECT file_id FROM numbers WHERE column_name = 'target') AS has_label,
    abs_corr, coalesce(abs_corr > 0.95, false) AS is_critical,
    regexp_matches(column_name,
        'past_due|dpd|delinquency|charge_off|recovery|write_off|default_flag|npl|restructur') AS is_warning,
    if(abs_corr > 0.3 AND place <= 15, place, NULL) AS info_rank
FROM ranked
