"""Predefined queries over a directory of the shop's tables. Each takes `(spark, data_dir)`.

They bind the operators and jobs to the tables in `sources.tables` and to the shop's default
parameters. Jobs run end to end, writing to a new directory under `spark.checkpoint.dir`, and their
results are read back from there.
"""
