"""Built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

A job only connects input tables to operators, models or streaming queries. Jobs that persist output
write it to a new subdirectory of ``spark.checkpoint.dir``, then read it back and return it. If a
job can be expressed in SQL, the equivalent DuckDB query is defined below it as ``<JOB>_SQL``.
"""
