SELECT * FROM {{cells(application_features)}}
