-- The current run's attribution to each of its features, for each row of some model inputs.
WITH seen AS (SELECT * FROM {{encoded($rows)}} JOIN {{current_run}} USING (run_id)),
conditions_met AS (
    SELECT row_id, leaf_id, bit_or(if(feature_value > above AND feature_value <= up_to, bit, 0)) AS met
    FROM seen JOIN {{leaf_conditions}} USING (feature_no) GROUP BY ALL),
totals AS (
    SELECT row_id, feature_no, sum(attribution) AS total
    FROM conditions_met JOIN {{leaf_attributions}} USING (leaf_id, met) GROUP BY ALL)
SELECT row_id, feature_no, feature_name, feature_value, coalesce(total, 0) AS shap_value,
    total IS NOT NULL AS is_used,
    row_number() OVER (PARTITION BY row_id ORDER BY abs(shap_value) DESC, feature_no)::INT AS driver_rank
FROM seen LEFT JOIN totals USING (row_id, feature_no)
