WITH weighted AS (
    SELECT sk_id_curr, target,
        if(target = 1, sum(1 - target) OVER () / sum(target) OVER (), 1) AS weight
    FROM applications WHERE target IN (0, 1) QUALIFY count(DISTINCT target) OVER () = 2),
sides AS (
    SELECT column_name, num_value AS threshold,
        (sum(count(*)) OVER below)::BIGINT AS n_left,
        sum(fsum(weight * (0.5 - target))) OVER below AS gl, sum(fsum(weight / 4)) OVER below AS hl,
        sum(fsum(weight * (0.5 - target))) OVER whole AS g, sum(fsum(weight / 4)) OVER whole AS h
    FROM {{impute_median}} JOIN weighted USING (sk_id_curr) WHERE num_value IS NOT NULL
    GROUP BY column_name, num_value
    WINDOW whole AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY num_value)),
gains AS (
    SELECT *, sign(gl) * greatest(abs(gl) - 0.1, 0) AS tl,
        sign(g - gl) * greatest(abs(g - gl) - 0.1, 0) AS tr,
        tl * tl / (hl + 1) + tr * tr / (h - hl + 1) - pow(greatest(abs(g) - 0.1, 0), 2) / (h + 1) AS gain
    FROM sides WHERE hl >= 5 AND h - hl >= 5),
best AS (
    SELECT * FROM gains WHERE gain > 1e-6
    QUALIFY gain >= max(gain) OVER (PARTITION BY column_name) * (1 - 1e-9))
SELECT column_name, threshold, gain, n_left, -0.05 * tl / (hl + 1) AS left_value,
    -0.05 * tr / (h - hl + 1) AS right_value
FROM best QUALIFY threshold = min(threshold) OVER (PARTITION BY column_name)
