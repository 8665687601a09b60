"""Streams over landed series rows: running yearly totals, the best year
per series and the current-value table.

The totals keep their aggregation state in Spark's state store
(checkpointed, partitioned by key hash); each micro-batch emits the keys it
changed with their full new values, which are upserted into a snapshot
table.  The current-value table is merged batch by batch instead, since the
table is itself the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.operators.snapshots import SnapshotTable
from lodestat.plans.observations import OBSERVATION_KEY, clean_observations, current_observations, merge_current
from lodestat.plans.series_reports import best_year_from_totals, yearly_totals
from lodestat.session import table_path, work_dir
from lodestat.sources.tables import small_tasks, write_and_reload
from lodestat.streaming.common import read_stream, run_to_end, schema_of, source_path

TOTALS_SCHEMA = "series_id STRING, year INT, total_value DOUBLE, n_rows BIGINT"
BEST_YEAR_SCHEMA = "series_id STRING, year INT, value DOUBLE"
CURRENT_SCHEMA = ("series_id STRING, year INT, period STRING, value DOUBLE, footnote_codes STRING, "
                  "source_key STRING, landed_at TIMESTAMP, n_versions BIGINT")


def running_totals(stream: DataFrame) -> DataFrame:
    """Streaming yearly totals per (series_id, year); no lateness limit, so
    a late row still counts."""
    return yearly_totals(clean_observations(stream))


def stream_yearly_totals(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Keep a yearly-totals table at ``table_path`` up to date."""
    spark = stream.sparkSession
    table = SnapshotTable(spark, table_path, ["series_id", "year"], TOTALS_SCHEMA)

    run_to_end(running_totals(stream).writeStream.outputMode("update").foreachBatch(table.upsert),
               checkpoint, "yearly_totals_stream")
    return table.read()


def stream_best_year(stream: DataFrame, totals_path: str, report_path: str, checkpoint: str) -> DataFrame:
    """Keep the totals table current, and after every micro-batch the best year
    of the series in it."""
    spark = stream.sparkSession
    totals = SnapshotTable(spark, totals_path, ["series_id", "year"], TOTALS_SCHEMA)
    report = SnapshotTable(spark, report_path, ["series_id"], BEST_YEAR_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = write_and_reload(batch, work_dir(spark, "best_year_batch"))
        totals.upsert(changed, batch_id)
        touched = totals.read().join(changed.select("series_id").distinct(), "series_id", "left_semi")
        report.upsert(best_year_from_totals(touched), batch_id)

    dated = stream.where(F.col("year").isNotNull())
    run_to_end(running_totals(dated).writeStream.outputMode("update").foreachBatch(apply),
               checkpoint, "best_year_stream")
    return report.read()


def stream_current_observations(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Merge every micro-batch into the current-value table.

    The table itself is the state: micro-batch N is reduced to its own current
    values, which are merged with the table's in the buckets they touch.  A
    batch that is in the table already changes nothing, and no copy of the table
    is kept in the streaming state store."""
    spark = stream.sparkSession
    table = SnapshotTable(spark, table_path, OBSERVATION_KEY, CURRENT_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(current_observations(batch), batch_id, merge_current)

    run_to_end(stream.writeStream.foreachBatch(apply), checkpoint, "current_observations_stream")
    return table.read()


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    small_tasks(spark, table_path(data_dir, "observations"))
    return read_stream(spark, source_path(data_dir, "observations"), schema_of(spark, data_dir, "observations"))


def run_yearly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals kept up to date by a stream over landed rows."""
    base = work_dir(spark, "yearly_totals_stream")
    return stream_yearly_totals(_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")


def run_best_year_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-year report refreshed by a stream over landed rows."""
    base = work_dir(spark, "best_year_stream")
    return stream_best_year(_stream(spark, data_dir), f"{base}/totals", f"{base}/report", f"{base}/checkpoint")


def run_current_observations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-value table merged batch by batch from a stream."""
    base = work_dir(spark, "current_observations_stream")
    return stream_current_observations(_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
