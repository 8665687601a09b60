"""Parquet tables: the landed inputs and the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestat.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``.  Selecting
    ``columns`` here lets the scan read only those columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


# A task needs some thirty times the room that its series rows take in their files.
PACKED_SCAN_BYTES = 32 << 20      # of such files read by a task
PACKED_SHUFFLE_BYTES = 4 << 20    # of such files for each shuffle partition


def small_tasks(spark: SparkSession, path: str) -> None:
    """Make the session cut work on the table at ``path``, whose rows are packed
    tightly in its files, into tasks of bounded size, however large the table
    is.  Adaptive execution joins shuffle partitions that turn out small.
    Settings that give smaller tasks already stay."""
    jvm, conf = spark.sparkContext._jvm, spark.conf
    split = jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(conf.get("spark.sql.files.maxPartitionBytes"))
    if split > PACKED_SCAN_BYTES:
        conf.set("spark.sql.files.maxPartitionBytes", str(PACKED_SCAN_BYTES))
    folder = jvm.org.apache.hadoop.fs.Path(path)
    size = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = int(conf.get(initial, None) or conf.get("spark.sql.shuffle.partitions"))
    if size > partitions * PACKED_SHUFFLE_BYTES:
        conf.set(initial, str(-(-size // PACKED_SHUFFLE_BYTES)))


# Rows and bytes per Arrow batch sent to Python.  Texts, pages and files run to
# megabytes, so batches hold far less than Spark's defaults of 10,000 rows and 64 MB.
BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20


def small_batches(df: DataFrame, rows: int = BATCH_ROWS) -> DataFrame:
    """Make the session of ``df`` send at most ``rows`` rows per Arrow batch, and
    none after the batch has BATCH_BYTES."""
    conf, utils = df.sparkSession.conf, df.sparkSession.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > rows:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    if not 0 < utils.byteStringAsBytes(conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) <= BATCH_BYTES:
        conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists",
                partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, by default a new folder; one that
    exists raises before anything runs.  ``sort_by`` orders rows inside each file so that row-group
    statistics let later filters skip data."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` and return the written table, which cuts the lineage so
    later stages re-read files instead of recomputing the plan."""
    write_table(df, path, **kwargs)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` when a
    write produced no folder there (for example a partition with no rows)."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
