SELECT risk_band, count(sk_id_curr) AS n_applications,
    n_applications / (SELECT greatest(count(*), 1) FROM applications) AS application_share,
    coalesce(sum(amt_credit), 0)::DOUBLE AS amt_credit_sum, avg(default_probability) AS mean_probability,
    count(label) AS n_labelled, count(*) FILTER (label = 1) AS n_defaults, avg(label) AS default_rate
FROM (SELECT unnest(['LOW', 'MEDIUM', 'HIGH']) AS risk_band)
LEFT JOIN {{scored_applications}} USING (risk_band)
GROUP BY risk_band
