"""Operators for preparing large text corpora: quality, duplicates, secrets, licences, language,
tokens, mixing, nearest neighbours, language-model scores and web archives.

Each operator takes a DataFrame and works on every row and every whole text.  Texts are read in
Arrow batches where a task needs numpy, and everything that meets across documents (counts, joins,
classes) is a Spark aggregation or join.  ``jobs`` holds one ready-made job per operator.
"""
