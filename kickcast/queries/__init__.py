"""Predefined reports and jobs that run on a directory of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Those that write tables do
so in a new directory under ``spark.checkpoint.dir``; call the underlying plan to use a persistent store. Each
``*_sql`` module holds the DuckDB reference queries that the tests compare with the corresponding Spark module.
"""
