"""Operators for preparing text corpora: language, duplicates, quality, leaks,
archives, token files, toxicity, secrets, source mixing and shards.

Each module holds one operator with its own DataFrame interface;
``rollbook.llm.jobs`` applies them to the tables of a folder.
"""
