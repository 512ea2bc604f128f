SELECT * REPLACE (
    if(column_name = 'code_gender', if(text_value = 'F', 'M', 'F'), text_value) AS text_value)
FROM {{book_inputs}}
