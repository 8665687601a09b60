"""Large tables are worked on in tasks of bounded size."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestat.operators.snapshots import SnapshotTable
from lodestat.plans import observations as obs
from lodestat.plans.sync import copy_files
from lodestat.sources import tables
from lodestat.sources.http import Response
from lodestat.sources.store import ObjectStore

SPLIT = "spark.sql.files.maxPartitionBytes"
PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture()
def defaults(spark):
    """The session with Spark's own task and batch sizes, and afterwards as it was."""
    names = (SPLIT, PARTITIONS, BATCH, ADVISORY)
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.unset(n)
    yield spark
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def landed(spark, folder):
    rows = spark.range(1000).select(
        F.concat(F.lit("S"), "id").alias("series_id"), F.lit(2020).alias("year"), F.lit("Q01").alias("period"), F.lit("1").alias("value"),
        F.lit("").alias("footnote_codes"), F.lit("a").alias("source_key"), F.lit("2024-01-01").cast("timestamp").alias("landed_at"))
    rows.write.parquet(f"{folder}/observations.parquet")


def test_few_large_files_reach_python_at_once(defaults, scratch):
    files = defaults.range(12, numPartitions=1).select(
        F.concat(F.lit("u"), "id").alias("url"), F.concat(F.lit("k"), "id").alias("object_key"), F.lit("v").alias("last_modified"),
        F.lit("insert").alias("action"), F.expr("repeat('x', 1 << 20)").alias("content"))
    copied = copy_files(files, ObjectStore(scratch), lambda row: Response(200, row["content"].encode()))
    assert {(r["error"], r["size"]) for r in copied.collect()} == {(None, 1 << 20)}
    batches = files.mapInPandas(lambda parts: (pd.DataFrame({"n": [len(p)]}) for p in parts), "n long").collect()
    assert sum(b["n"] for b in batches) == 12 and max(b["n"] for b in batches) <= 5


def test_series_rows_are_scanned_in_small_splits(defaults, scratch):
    landed(defaults, scratch)
    assert obs.run_quarantine_observations(defaults, scratch).count() == 0
    assert int(defaults.conf.get(SPLIT)) == tables.PACKED_SCAN_BYTES
    defaults.conf.set(SPLIT, "1m")           # smaller ones stay
    obs.read_observations(defaults, scratch)
    assert defaults.conf.get(SPLIT) == "1m"


def test_shuffle_partitions_grow_with_the_series_rows(defaults, scratch, monkeypatch):
    landed(defaults, scratch)
    monkeypatch.setattr(tables, "PACKED_SHUFFLE_BYTES", 100)
    assert obs.run_source_landings(defaults, scratch).first()["n_series"] == 1000
    assert int(defaults.conf.get(PARTITIONS)) > int(defaults.conf.get("spark.sql.shuffle.partitions"))


def test_a_large_bucket_is_written_by_several_tasks(defaults, scratch):
    defaults.conf.set(ADVISORY, "16k")
    table = SnapshotTable(defaults, f"{scratch}/t", ["k"], "k long, v string", buckets=1)
    table.merge(defaults.range(0, 40_000, 1, 8).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v")), 1,
                lambda old, new: new)
    assert table.read().distinct().count() == 40_000
    assert table.read().select(F.input_file_name()).distinct().count() > 1
