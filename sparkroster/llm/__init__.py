"""Operators that turn a raw text corpus into training data for language models.

Inputs are DataFrames with `doc_id` and `text` columns. Ids may be duplicated or null, and null text
is treated as empty. Extra columns of any name are allowed: operators that select documents pass
them through unchanged, and operators that add columns overwrite existing ones with the same name.
Texts of any length are processed without truncation, and empty input produces empty output.
"""
