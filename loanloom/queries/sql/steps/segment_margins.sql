SELECT margin, default_probability, label, unnest([
    ['name_contract_type', coalesce(name_contract_type, 'Unknown')],
    ['name_income_type', coalesce(name_income_type, 'Unknown')],
    ['organization_type', coalesce(organization_type, 'Unknown')],
    ['outside_scores', len(list_filter(
        [ext_source_1, ext_source_2, ext_source_3], lambda e: NOT isnan(e)))::VARCHAR]]) AS part
FROM {{scored_applications}} WHERE label IS NOT NULL
