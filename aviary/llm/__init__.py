"""Corpus preparation for language-model training.

Operators over a table of documents (or web pages): quality ranking and
rules, decontamination, near-duplicate and repeated-passage removal,
secret scans, web archives, host reputation, sharding and token encoding.
Each module holds one operator with a general interface;
``aviary.llm.jobs`` applies them to the tables of a data folder.
"""
