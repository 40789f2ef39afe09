"""Structured Streaming jobs that incrementally update tables as documents arrive.

Each module has a ``start_*`` function that takes any streaming DataFrame and returns the running
query, a ``read_*`` function for its output table, and a job that processes all available input in
a data directory.
"""
