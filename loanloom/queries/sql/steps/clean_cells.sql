-- Cells with the never-employed marker as a missing value, and its flag as the last column.
SELECT * REPLACE (if(column_name = 'days_employed', nullif(num_value, 365243), num_value) AS num_value)
FROM $rows
UNION ALL
SELECT sk_id_curr, label, 'days_employed_anom', 1000, false, if(num_value = 365243, 1, 0), NULL
FROM $rows WHERE column_name = 'days_employed'
