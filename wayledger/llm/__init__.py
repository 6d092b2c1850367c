"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Extra columns with any name are
allowed. Operators that return their input rows pass these columns through unchanged, unless an output
column of the same name overwrites them. Texts are never truncated, and empty input produces an empty
result with the usual schema.
"""
