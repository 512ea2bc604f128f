-- Each delivered record with its fields and its file's header.
WITH lines AS (
    SELECT file_id, file_name, line_no,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM csv_lines WHERE line_text != '')
SELECT r.*, list_transform(h.fields, lambda name: lower(name)) AS header,
    len(r.fields) > len(h.fields) AS is_rejected
FROM lines r JOIN lines h ON h.file_id = r.file_id AND h.line_no = 0
WHERE r.line_no != 0
