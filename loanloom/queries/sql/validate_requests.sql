SELECT request_id, outcome, failed_fields, application_id
FROM score_requests JOIN {{judged_requests}} USING (request_id)
