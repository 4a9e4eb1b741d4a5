"""Predefined queries. Each takes `(spark, data_dir)`, reads the tables in that directory and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir` and return the output read back from it.
If a query can be expressed in SQL, an adjacent SQL file named after the query defines its result.
"""
