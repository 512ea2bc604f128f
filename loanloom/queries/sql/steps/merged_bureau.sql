-- The held bureau reports after the delivery.
SELECT * FROM bureau ANTI JOIN {{last_bureau_reports}} USING (sk_id_bureau)
UNION ALL BY NAME SELECT * FROM {{last_bureau_reports}}
