"""Built-in queries over a directory of input tables.

Each query takes `(spark, tables)` and returns a DataFrame. Queries that write data accept an optional `output`, the
root path of a `Store`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
