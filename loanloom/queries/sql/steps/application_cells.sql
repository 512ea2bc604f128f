SELECT * FROM {{cells(applications)}}
