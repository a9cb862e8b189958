"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query that runs a job gives it a new workspace in the shared checkpoint directory and returns the job's
output. Queries that can be expressed in SQL have a DuckDB statement of the same name in their package; see `sql`.
"""
