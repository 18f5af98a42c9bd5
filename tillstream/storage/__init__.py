"""Parquet storage for job output on any Hadoop-compatible file system.

Data is never overwritten in place. Each write goes to a new directory and is committed atomically
with a small marker file, so a job failure cannot leave a table partially updated.
"""
