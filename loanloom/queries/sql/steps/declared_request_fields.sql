SELECT 'text' AS rule, unnest(['application_id', 'code_gender', 'flag_own_car', 'flag_own_realty',
    'name_income_type', 'name_education_type', 'name_family_status', 'name_housing_type',
    'name_contract_type', 'organization_type', 'occupation_type']) AS column_name
UNION ALL SELECT 'number', unnest(['amt_income_total', 'amt_credit', 'amt_annuity', 'amt_goods_price',
    'cnt_fam_members'])
UNION ALL SELECT 'score', unnest(['ext_source_1', 'ext_source_2', 'ext_source_3'])
UNION ALL SELECT 'whole', unnest(['days_birth', 'days_employed', 'region_rating_client', 'cnt_children'])
