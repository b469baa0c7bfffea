"""Preparation of language-model training data as Spark jobs.

Each module is one step over a table of documents or web pages; ``queries``
has a ready-to-run function for each, taking a session and the folder of
tables.
"""
