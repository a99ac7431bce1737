"""Ready-to-run queries over a directory of raw Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a new
scratch directory under `spark.checkpoint.dir`. Queries expressible in plain SQL have a reference SQL
file of the same name next to the code, and the tests compare the two results.
"""
