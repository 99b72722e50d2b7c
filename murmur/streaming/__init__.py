"""Structured Streaming versions of the incremental jobs.

Every stream reads Parquet files of a table folder with the table's declared
schema, keeps its progress in a checkpoint folder and writes to a sink that a
restart neither duplicates nor loses: the file sink commits each micro-batch
once, and batch tables are overwritten by batch id, so a replayed batch
replaces its own earlier output.
"""
