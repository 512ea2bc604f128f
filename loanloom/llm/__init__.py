"""Text corpus preparation for language model training: filter, deduplicate, score, mix and pack.

A corpus is a DataFrame with an integer `doc_id` column and a string `text` column. Additional
columns may have any name. Operators that add columns overwrite existing columns of the same name.
"""
