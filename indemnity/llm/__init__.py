"""Preparing text corpora for language-model training on Apache Spark.

Each module holds one operator that takes and returns DataFrames, and a
job that applies it to the tables of a folder. Operators that need several
passes keep their intermediate tables in the shared folder the cluster
names in ``spark.checkpoint.dir``.
"""
