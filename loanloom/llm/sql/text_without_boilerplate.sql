WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, max(page_no) OVER (PARTITION BY source) AS site_pages
    FROM (SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY text) AS page_no FROM documents)
), lines AS (
    SELECT row_no, page_no, source, site_pages, line, line_no,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM numbered, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, line_no)
), judged AS (
    SELECT *,
           count(DISTINCT page_no) OVER (PARTITION BY source, content) AS line_pages,
           content <> '' AND line_pages >= 3 AND line_pages / site_pages > 0.01 AS is_boilerplate
    FROM lines
), cleaned AS (
    SELECT row_no,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS rest,
           count(*) AS n_lines,
           count(*) FILTER (is_boilerplate) AS n_lines_dropped
    FROM judged
    GROUP BY row_no
)
SELECT doc_id, source, rest AS text,
       coalesce(n_lines, 0) AS n_lines,
       coalesce(n_lines_dropped, 0) AS n_lines_dropped
FROM numbered LEFT JOIN cleaned USING (row_no)
