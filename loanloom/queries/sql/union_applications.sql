SELECT * EXCLUDE (row_id) FROM {{delivered_application_cells}}
