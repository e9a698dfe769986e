"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents, pages or benchmark
items; :mod:`jobpulse.llm.jobs` applies them to the stored tables.
"""
