SELECT sk_id_curr, nullif(days_employed, 365243) AS days_employed,
    if(applications.days_employed = 365243, 1, 0)::TINYINT AS days_employed_anom
FROM applications
