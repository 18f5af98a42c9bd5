"""End-to-end pipelines over a directory of recorded tables. Each takes ``(spark, data_dir)``.

A plan connects a source to operators or to a streaming job, runs it over the whole table, and
returns the result. Streaming plans run as real streaming queries and return the contents of their
sink. Checkpoints, tables and models are written to a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the plan holds a simple
reference query in DuckDB's dialect. The tests compare each plan's output with its reference query.
"""
