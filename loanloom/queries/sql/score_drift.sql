WITH weekly AS (
    SELECT date_trunc('week', sent_at)::DATE AS week_start, default_probability AS p, risk_band
    FROM {{scored_requests}}),
shares AS (
    SELECT week_start, x, avg((p <= x)::INT) AS share
    FROM weekly, (SELECT DISTINCT p AS x FROM weekly) GROUP BY ALL),
distances AS (
    SELECT week_start, max(gap) AS ks_distance
    FROM (SELECT *, abs(share - first(share) OVER (PARTITION BY x ORDER BY week_start)) AS gap FROM shares)
    GROUP BY week_start)
SELECT week_start, count(*) AS n_requests, avg(p) AS mean_probability, median(p) AS median_probability,
    avg((risk_band = 'HIGH')::INT) AS high_share, ks_distance
FROM weekly JOIN distances USING (week_start) GROUP BY ALL
