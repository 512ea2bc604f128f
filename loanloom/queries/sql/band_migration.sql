WITH aged AS (SELECT * FROM {{scores(book_inputs)}} JOIN {{deployments}} USING (run_id)),
moves AS (
    SELECT o.risk_band AS old_band, n.risk_band AS new_band, label,
        n.default_probability - o.default_probability AS change
    FROM aged o JOIN aged n USING (row_id) JOIN {{scored_applications}} ON sk_id_curr = row_id
    WHERE o.age = 2 AND n.age = 1),
bands AS (SELECT unnest(['LOW', 'MEDIUM', 'HIGH']) AS band FROM {{deployments}} WHERE age = 2)
SELECT old_band, new_band, count(change) AS n_applications, avg(change) AS mean_change,
    count(label) AS n_labelled, avg(label) AS default_rate
FROM (SELECT o.band AS old_band, n.band AS new_band FROM bands o, bands n)
LEFT JOIN moves USING (old_band, new_band)
GROUP BY ALL
