"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains the shop's tables as Parquet; see :mod:`cartlens.queries.inputs`. Each query that
writes output uses its own new subdirectory of the cluster's shared directory.
"""
