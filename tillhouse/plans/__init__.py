"""Ready-to-run jobs. Each takes a SparkSession and a data directory and returns its result.

Job modules have companion ``*_sql`` modules with equivalent DuckDB queries, which the tests use
to compute expected results. Jobs that write data use a new directory under
``spark.checkpoint.dir`` unless a location is provided.
"""
