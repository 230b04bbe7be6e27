"""Batch jobs over the tables of a rating service.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that publish tables also take
``output_dir``; if it is omitted, they write to scratch storage that persists for the lifetime of the application.

The ``*_SQL`` constant next to a job is its reference query in plain DuckDB SQL. The tests compare their results.
"""
