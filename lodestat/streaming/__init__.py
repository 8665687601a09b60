"""Structured Streaming versions of the jobs.

Each stream reads a folder of landed Parquet files, keeps its progress and
state in a checkpoint folder and writes its result either through Spark's
exactly-once file sink or, for keyed results, by upserting each
micro-batch into a versioned snapshot table (a replayed micro-batch
rewrites the same version).  Every ``run_*`` function drives its stream to
the end of the available input (``availableNow``) and returns the final
table.
"""
