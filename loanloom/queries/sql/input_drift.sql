WITH cuts AS (
    SELECT column_name, list_transform(range(1, 10), lambda k: sorted[ceil(k * len(sorted) / 10)::INT]) AS points
    FROM (
        SELECT column_name, list(num_value ORDER BY num_value) AS sorted
        FROM {{clean_cells(labelled_cells)}} WHERE num_value IS NOT NULL GROUP BY column_name)),
binned AS (
    SELECT week_start, column_name,
        if(num_value IS NULL, 10, coalesce(len(list_filter(points, lambda p: p < num_value)), 0)) AS own_bin
    FROM (
        SELECT date_trunc('week', sent_at)::DATE AS week_start, column_name, num_value
        FROM {{declared_request_values}} WHERE rule != 'text'
        UNION ALL SELECT NULL, column_name, num_value FROM {{clean_cells(labelled_cells)}})
    LEFT JOIN cuts USING (column_name)),
shares AS (
    SELECT week_start, column_name, bin, count(*) AS n_rows, avg((own_bin = bin)::INT) AS share,
        greatest(share, 0.0001) AS raised
    FROM (SELECT *, unnest(range(11)) AS bin FROM binned) GROUP BY week_start, column_name, bin)
SELECT a.week_start, a.column_name AS field_name, a.n_rows AS n_requests,
    max(a.share) FILTER (a.bin = 10) AS missing_share,
    sum((a.raised - b.raised) * ln(a.raised / b.raised)) AS psi
FROM shares a LEFT JOIN (SELECT * FROM shares WHERE week_start IS NULL) b USING (column_name, bin)
WHERE a.week_start IS NOT NULL GROUP BY ALL
