SELECT * FROM {{judged_requests}} WHERE outcome = 'valid'
