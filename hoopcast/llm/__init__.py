"""Preparing text corpora for language-model training on Spark.

Each module holds one operator as functions on DataFrames, and the query that
applies it to the tables of a folder. Nothing outside this package uses it.
"""
