"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (doc_id, text, ...);
`jobs` applies them to a data folder with production parameters.
"""
