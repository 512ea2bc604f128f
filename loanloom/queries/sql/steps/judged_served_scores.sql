-- The last served score of each labelled applicant in each week and run.
SELECT part, margin, target AS label
FROM {{weekly_served_scores}} JOIN applications USING (sk_id_curr) WHERE target IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY part, sk_id_curr ORDER BY sent_at DESC, request_id DESC) = 1
