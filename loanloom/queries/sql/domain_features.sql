SELECT sk_id_curr, COLUMNS('ext_source_[a-z].*|.*_ratio|credit_term')
FROM {{with_domain_features(applications)}}
