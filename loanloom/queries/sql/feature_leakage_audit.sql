SELECT 'CRITICAL' AS severity, column_name, 'near_perfect' AS check_name, abs_corr
FROM {{target_correlation}} WHERE abs_corr > 0.95
UNION ALL
SELECT 'WARNING', column_name, 'pattern_flags', abs_corr
FROM (SELECT DISTINCT column_name FROM {{feature_cells}}) LEFT JOIN {{target_correlation}} USING (column_name)
WHERE regexp_matches(
    column_name, 'past_due|dpd|delinquency|charge_off|recovery|write_off|default_flag|npl|restructur')
UNION ALL
SELECT 'INFO', column_name, 'high_correlation', abs_corr
FROM {{target_correlation}} WHERE abs_corr > 0.3 AND corr_rank <= 15
