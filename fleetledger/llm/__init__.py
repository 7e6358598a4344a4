"""Operators that turn raw pages and documents into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a string `text` column.
`jobs` applies each operator to the tables in a source directory, and `stages` wraps five of them as pipeline stages.
Nothing else in the library imports this package.
"""
