"""Stream of API responses into the population history, and the report
refresh triggered by population arrivals."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.plans import population as pop
from lodestat.plans.reports import daily_reports
from lodestat.session import work_dir
from lodestat.sources.tables import path_exists
from lodestat.streaming.arrivals import watched_arrivals
from lodestat.streaming.common import read_stream, run_to_end, schema_of, source_path

REFRESH_LOG_SCHEMA = ("batch_id BIGINT, n_arrivals BIGINT, first_arrived_at TIMESTAMP, "
                      "last_arrived_at TIMESTAMP, reports_dir STRING")


def stream_population_history(stream: DataFrame, history_path: str, quarantine_path: str,
                              checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Append the records of every valid accepted document to the history
    table and the unusable responses to the quarantine table.  Each
    micro-batch writes its own ``batch_id=`` partition in overwrite mode, so
    a replayed batch replaces its own rows and every record lands once."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        decoded = pop.accepted_responses(batch).persist()
        valid = decoded.where(F.col("reason").isNull()).drop("reason")
        records = pop.document_records(valid, ["response_id", "object_key", "called_at"]).select(
            "response_id", "object_key", "called_at", "nation_id", "nation", "year", "population")
        records.write.mode("overwrite").parquet(f"{history_path}/batch_id={batch_id}")
        (decoded.where(F.col("reason").isNotNull())
         .select("response_id", "object_key", "called_at", "reason")
         .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        decoded.unpersist()

    run_to_end(stream.writeStream.foreachBatch(apply), checkpoint, "population_history_stream")
    history = spark.read.parquet(history_path).drop("batch_id")
    quarantine = spark.read.parquet(quarantine_path).drop("batch_id")
    return history, quarantine


def stream_report_refresh(arrivals: DataFrame, observations_path: str, responses_path: str,
                          out_dir: str, checkpoint: str, prefix: str = "population/") -> DataFrame:
    """Re-run the whole report set once per micro-batch that holds at least
    one watched arrival, reading the inputs as they are at that moment;
    a batch without arrivals refreshes nothing.  Returns the refresh log."""
    spark = arrivals.sparkSession
    log_path = f"{out_dir}/refresh_log"

    def apply(batch: DataFrame, batch_id: int) -> None:
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first"),
                          F.max("arrived_at").alias("last")).first()
        if stats["n"] == 0:
            return
        # A batch that is repeated after a crash writes its reports anew; the log names the last ones.
        reports_dir = f"{out_dir}/reports/batch_id={batch_id}/{uuid.uuid4().hex}"
        daily_reports(spark.read.parquet(observations_path), spark.read.parquet(responses_path), reports_dir)
        spark.createDataFrame([(batch_id, stats["n"], stats["first"], stats["last"], reports_dir)],
                              REFRESH_LOG_SCHEMA) \
            .write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    run_to_end(watched_arrivals(arrivals, prefix).writeStream.foreachBatch(apply), checkpoint,
               "report_refresh_stream")
    columns = [f.split()[0] for f in REFRESH_LOG_SCHEMA.split(", ")]
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], REFRESH_LOG_SCHEMA)
    return spark.read.parquet(log_path).select(*columns)


def run_population_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population history appended by a stream over API responses."""
    base = work_dir(spark, "population_history_stream")
    stream = read_stream(spark, source_path(data_dir, "api_responses"), schema_of(spark, data_dir, "api_responses"))
    history, _ = stream_population_history(stream, f"{base}/history", f"{base}/quarantine", f"{base}/checkpoint")
    return history


def run_report_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refresh per micro-batch of population arrivals."""
    base = work_dir(spark, "report_refresh_stream")
    arrivals = read_stream(spark, source_path(data_dir, "arrivals"), schema_of(spark, data_dir, "arrivals"))
    return stream_report_refresh(arrivals, os.path.join(data_dir, "observations.parquet"),
                                 os.path.join(data_dir, "api_responses.parquet"), base, f"{base}/checkpoint")
