"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and a job ``job(spark, data_dir)`` that
applies it to a whole table. Nothing outside this subpackage imports it.
"""
