"""Gapless numbers without sending a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestat.session import work_dir
from lodestat.sources.tables import write_and_reload


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... within each value of ``group`` in the
    given order.

    Rows are sorted in ranges over (group, order), so a large group spreads
    over many tasks; a range's numbers start where the group's earlier ranges
    end.  Only one row per group and range passes through a window.
    """
    place = F.monotonically_increasing_id()
    ranges = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = write_and_reload(ranges.withColumn("_place", place).withColumn("_range", F.shiftright("_place", 33)),
                              work_dir(df.sparkSession, "numbering"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_n")).select(
        F.col(group).alias("_group"), F.col("_range").alias("_part"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    joined = placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_part")))
    return joined.withColumn(name, F.col("_place") + F.col("_shift")).drop(
        "_place", "_range", "_group", "_part", "_shift")
