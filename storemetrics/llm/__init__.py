"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator on DataFrames of documents, web pages or
embedding vectors; ``queries`` applies them to a folder of tables.
"""
