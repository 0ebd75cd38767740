"""Preparing text corpora for language-model training.

One module per operator. Each has a function on DataFrames, with the columns
named by arguments, and a job taking ``(spark, data_dir)`` that applies it to
the ``documents`` table of a folder.
"""
