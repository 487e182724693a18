"""Predefined queries. Each takes a SparkSession and the service's Parquet table directory, and returns a DataFrame.

Queries only wire tables to the operators and jobs in the other packages. Any output or intermediate data is written
to a new directory under `spark.checkpoint.dir`.
"""
