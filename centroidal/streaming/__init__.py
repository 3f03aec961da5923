"""Streaming jobs that incrementally update tables under `output_dir` from the files of an input table.

Each call processes all files that have arrived since the last call with the same `output_dir`, then
returns the current result. To resume an interrupted job, call it again. Results are independent of arrival
order and micro-batch boundaries. Late rows are always included, so no watermark drops them;
operator state is stored in RocksDB, where it is not limited by executor memory. Jobs that upsert
append changed rows to plain Parquet under `results/load=<batch>`, and the latest row per key takes precedence.
"""
