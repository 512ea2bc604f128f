-- The indicator that each level of the other text columns sets, learned from some training cells.
WITH levels AS (
    SELECT column_name, position, coalesce(text_value, 'Unknown') AS level,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level DESC) > 19 AS is_pooled
    FROM $rows
    WHERE is_text
        AND column_name NOT IN ('code_gender', 'flag_own_car', 'flag_own_realty', 'emergencystate_mode')
    GROUP BY column_name, position, level)
SELECT column_name, position, level,
    'cat__' || column_name || '_' || if(is_pooled, 'infrequent', level) AS feature_name,
    dense_rank() OVER (PARTITION BY column_name ORDER BY is_pooled, if(is_pooled, '', level))::INT - 1
        AS indicator_no
FROM levels
