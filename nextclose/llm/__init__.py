"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. By default they read the ``doc_id`` and ``text`` columns,
pass all other columns through, and overwrite any column with the same name as an output column.
"""
