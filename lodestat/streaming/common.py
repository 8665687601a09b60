"""Stream sources and the run loop shared by the streams."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def source_path(data_dir: str, name: str) -> str:
    """Path the file stream source watches for table ``name``: the table's
    folder, or a one-file glob when the table is a single Parquet file
    (the file source needs a directory or a pattern)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def schema_of(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).schema


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Start ``writer`` with the checkpoint, process everything available,
    then stop; a failure in a micro-batch is raised here.  The query name
    gets a unique suffix so two runs of one stream can share a session."""
    query = (writer.option("checkpointLocation", checkpoint)
             .queryName(f"{name}-{uuid.uuid4().hex[:8]}").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
