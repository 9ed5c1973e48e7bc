"""End-to-end jobs. Each takes a SparkSession and the input table directory and returns its result.

Jobs that write files accept an ``output`` directory, defaulting to a new one under the shared
checkpoint directory. Constants ending in ``_SQL`` are DuckDB reference queries that the tests
compare against the job results.
"""
