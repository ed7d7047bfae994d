"""Entry points for running each job and report on a directory of Parquet inputs.

A query is a function that takes `(spark, data_dir)` and returns a DataFrame. It reads
`<data_dir>/<table>.parquet` and writes any data it needs to store to a new directory under the
shared scratch directory. The `*_SQL` constant after a query is its DuckDB SQL equivalent, and the
tests compare the two results.
"""
