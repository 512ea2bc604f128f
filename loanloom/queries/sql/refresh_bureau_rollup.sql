SELECT *, coalesce(sk_id_curr IN (
    SELECT sk_id_curr FROM bureau SEMI JOIN {{last_bureau_reports}} USING (sk_id_bureau)
    UNION SELECT sk_id_curr FROM {{last_bureau_reports}}), false) AS refreshed
FROM {{bureau_features(merged_bureau)}}
