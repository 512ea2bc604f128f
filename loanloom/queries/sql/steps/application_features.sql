-- All applications with all their features.
SELECT * FROM applications
LEFT JOIN {{history_features}} USING (sk_id_curr)
LEFT JOIN {{domain_features}} USING (sk_id_curr)
