SELECT * FROM {{previous_features(previous_applications)}}
