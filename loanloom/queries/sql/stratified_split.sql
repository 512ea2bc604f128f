WITH quotas AS (
    SELECT count(*) AS n, count(*) FILTER (target = 1) AS d,
        ceil(n / 5) AS n_test, floor(n_test * d / n + 0.5) AS d_test,
        ceil((n - n_test) / 4) AS n_val,
        floor(n_val * (d - d_test) / greatest(n - n_test, 1) + 0.5) AS d_val
    FROM applications WHERE target IN (0, 1)),
ranked AS (
    SELECT sk_id_curr, target,
        row_number() OVER (PARTITION BY target ORDER BY md5('42:' || sk_id_curr), sk_id_curr) AS place
    FROM applications WHERE target IN (0, 1))
SELECT sk_id_curr, target,
    CASE
        WHEN place <= if(target = 1, d_test, n_test - d_test) THEN 'test'
        WHEN place <= if(target = 1, d_test + d_val, n_test + n_val - d_test - d_val) THEN 'val'
        ELSE 'train'
    END AS split_name
FROM ranked, quotas
