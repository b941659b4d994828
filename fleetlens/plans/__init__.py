"""Named queries: each takes a SparkSession and a dataset directory, and returns a DataFrame.

Queries that run a job give it a new directory under `spark.checkpoint.dir` and return its output.
Where a query can be expressed in SQL, an equivalent DuckDB reference query is defined next to it,
written for clarity rather than scale. The tests compare the two.
"""
