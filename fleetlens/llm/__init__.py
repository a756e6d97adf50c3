"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operator; ``jobs`` holds the named jobs ``job(spark, root)`` over a folder of
tables. Nothing outside this package imports it.
"""
