"""Preparation of text corpora for language-model training.

Every module holds one operator with a general interface and a thin job
``<name>_job(spark, root)`` that applies it to the tables in a folder. Operators that
stay in built-in expressions are marked as such in their module; the others do their
array work in numpy inside Spark tasks, one bounded batch of rows at a time.
"""
