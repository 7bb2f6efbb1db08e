"""Predefined queries over a directory of feed tables. Each takes (spark, data_dir) and returns a DataFrame.

Queries that run a job or a stream write its output to a new directory under `spark.checkpoint.dir`. To choose the
output location, call the job directly or use the CLI.
"""
