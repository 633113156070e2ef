"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface (column names and
thresholds are parameters) and one query function of ``(spark, folder)`` that
applies it to a whole table with production parameters. Nothing else in the
library imports this subpackage.
"""
