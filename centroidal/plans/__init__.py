"""Batch jobs that read tables from a data directory, write any persistent outputs and return a result.

Every job takes `(spark, data_dir)`. Jobs that write also take `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. The `*_sql` modules provide equivalent queries in DuckDB SQL.
"""
