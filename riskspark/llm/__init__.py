"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and a job function
``(spark, base_dir) -> DataFrame`` that applies it to a whole table of ``base_dir``.
"""
