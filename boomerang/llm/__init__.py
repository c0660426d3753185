"""Operators that turn raw texts, conversations and embeddings into training data for language models.

Each operator takes and returns DataFrames. Documents require `doc_id` and `text` columns. Unless documented
otherwise, an operator returns one row per input row, with the input columns plus its output columns. Output
columns overwrite input columns of the same name; no other column names are reserved.
"""
