SELECT * FROM {{application_cells}} WHERE label IN (0, 1)
