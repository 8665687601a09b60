"""Streams over object-created notifications of the target store.

Notifications may be redelivered (the whole row repeats) and may arrive
hours late.  No watermark is set on purpose: a late row must still count,
so the set of seen message ids is kept in the state store (hash-partitioned
by message id across tasks) for the life of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.operators.snapshots import SnapshotTable
from lodestat.session import work_dir
from lodestat.streaming.common import read_stream, run_to_end, schema_of, source_path

# Key prefix of the notifications that trigger a report refresh.
WATCHED_PREFIX = "population/"

COUNTS_SCHEMA = "object_key STRING, n_messages BIGINT, last_arrived_at TIMESTAMP, total_size BIGINT"


def watched_arrivals(stream: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """Notifications whose key starts with ``prefix`` (exact, case-sensitive)."""
    return stream.where(F.col("object_key").startswith(prefix)).select("message_id", "object_key", "arrived_at")


ARRIVAL_COLUMNS = ["message_id", "object_key", "event_name", "size", "arrived_at"]


def drop_local_copies(stream: DataFrame, key: str = "message_id") -> DataFrame:
    """Drop repeated ``key`` values inside each Arrow batch before any shuffle.
    Streaming de-duplication has no map-side step of its own, so without this
    every copy of a message redelivered many times would reach the single task
    that owns its key."""
    return stream.mapInPandas(lambda batches: (pdf.drop_duplicates(key) for pdf in batches), stream.schema)


def unique_arrivals(stream: DataFrame) -> DataFrame:
    """Each message once: redeliveries are dropped however late they come.
    Copies are first dropped inside each batch of rows, then across the stream
    by the state store."""
    return drop_local_copies(stream.select(*ARRIVAL_COLUMNS)).dropDuplicates(["message_id"])


def arrival_counts(stream: DataFrame) -> DataFrame:
    """Per object key: distinct messages, latest arrival and total size."""
    return unique_arrivals(stream).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.sum("size").alias("total_size"))


def stream_to_files(df: DataFrame, out: str, checkpoint: str, name: str) -> DataFrame:
    """Append a stream to Parquet files with Spark's exactly-once file sink
    and return what the sink committed."""
    run_to_end(df.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, name)
    return df.sparkSession.read.parquet(out)


def stream_arrival_counts(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    table = SnapshotTable(stream.sparkSession, table_path, ["object_key"], COUNTS_SCHEMA)
    run_to_end(arrival_counts(stream).writeStream.outputMode("update")
               .foreachBatch(table.upsert),
               checkpoint, "arrival_counts_stream")
    return table.read()


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, source_path(data_dir, "arrivals"), schema_of(spark, data_dir, "arrivals"))


def run_arrivals_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream of notifications under population/."""
    base = work_dir(spark, "arrivals_filtered")
    return stream_to_files(watched_arrivals(_stream(spark, data_dir)), f"{base}/out", f"{base}/checkpoint",
                           "arrivals_filtered")


def run_arrivals_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream of notifications with redeliveries dropped."""
    base = work_dir(spark, "arrivals_dedup")
    return stream_to_files(unique_arrivals(_stream(spark, data_dir)), f"{base}/out", f"{base}/checkpoint",
                           "arrivals_dedup")


def run_arrival_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct notifications and latest arrival per key, streamed."""
    base = work_dir(spark, "arrival_counts_stream")
    return stream_arrival_counts(_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")


# What the arrival streams end with once the whole log is consumed, stated
# in DuckDB SQL over the log read as a table.
ARRIVALS_FILTERED_SQL = f"""
SELECT message_id, object_key, arrived_at FROM arrivals WHERE starts_with(object_key, '{WATCHED_PREFIX}')
"""

ARRIVALS_DEDUP_SQL = """
SELECT DISTINCT message_id, object_key, event_name, size, arrived_at FROM arrivals
"""

ARRIVAL_COUNTS_SQL = """
WITH once AS (SELECT DISTINCT message_id, object_key, size, arrived_at FROM arrivals)
SELECT object_key, COUNT(*) AS n_messages, MAX(arrived_at) AS last_arrived_at, SUM(size) AS total_size
FROM once GROUP BY object_key
"""
