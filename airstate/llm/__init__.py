"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own ``DataFrame -> DataFrame`` interface, and a
query function taking ``(spark, data_dir)`` that applies it to a whole table. Operators
read the columns ``doc_id`` and ``text`` (or those their arguments name) and ignore all
others, so extra columns never clash with theirs.
"""
