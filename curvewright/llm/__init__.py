"""Operators that turn a text corpus into training data for language models.

Operators take and return DataFrames; ``queries`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.

Unless documented otherwise, an operator returns one row per input row (including duplicates),
passes through extra columns, and overwrites columns that share a name with its outputs.

Tasks process text in batches of about 1 MB. A larger document is never split: it is sent to the
Python worker whole, where intermediate arrays can take up to about 50 times its size. Size
``spark.executor.memoryOverhead`` for the largest document.
"""
