"""Batch analyses and the jobs that run them.

Each module defines analyses, which transform a corpus or DataFrames into a DataFrame, followed by
their jobs. A job takes ``(spark, data_dir)``, reads the Parquet tables in that directory and returns
its result. Jobs that write output also take ``output_dir``, which defaults to a new directory under
the cluster's shared checkpoint directory.
"""
