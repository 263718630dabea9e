"""Jobs that turn raw text and vectors into training data for language models.

Each module holds one operator with a DataFrame interface; ``jobs`` applies the
operators to the Parquet tables of a data folder. Nothing else in the library
imports this subpackage.
"""
