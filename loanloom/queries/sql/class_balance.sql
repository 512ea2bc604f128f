SELECT split_name, count(target) AS n_rows, count(*) FILTER (target = 1) AS n_defaults,
    avg(target) AS default_rate,
    if(split_name = 'train', (n_rows - n_defaults) / nullif(n_defaults, 0), NULL) AS scale_pos_weight
FROM (SELECT unnest(['train', 'val', 'test']) AS split_name)
LEFT JOIN {{stratified_split}} USING (split_name)
GROUP BY split_name
