"""Batch jobs.

Each job takes a Spark session and an input path, and returns its result as a DataFrame.
Jobs that persist tables write them to ``output_dir``, or to a new scratch directory by default.
Each module has a matching ``*_sql.py`` with the DuckDB reference queries used by the tests.
"""
