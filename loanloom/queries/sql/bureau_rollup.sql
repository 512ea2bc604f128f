SELECT * FROM {{bureau_features(bureau)}}
