"""Per-group selections: the first or last row of each group and the latest
version of each key.  All are plain aggregations over a struct, so Spark combines
them map-side before the shuffle and a hot key never reaches one task as
raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestat.operators.relational import broadcastable


def max_struct(order: list[Column], payload: list[Column], name: str = "_top") -> Column:
    """Aggregate keeping the payload of the row with the largest ``order``
    tuple.  Struct comparison is field by field with null below any value,
    so ``order`` fields must already point "larger is better"."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + payload
    return F.max(F.struct(*fields)).alias(name)


def min_struct(order: list[Column], payload: list[Column], name: str = "_first") -> Column:
    """Like max_struct, keeping the row with the smallest ``order`` tuple."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + payload
    return F.min(F.struct(*fields)).alias(name)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple (for
    example the latest fetch, ties to the larger id).  Every other column
    comes from that row."""
    payload = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        max_struct([F.col(o) for o in order], [F.col(f"`{c}`") for c in payload], name="_latest"))
    return agg.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in payload])


def latest_whole_rows(df: DataFrame, keys: list[str], order: list[str], row_id: str) -> DataFrame:
    """The rows that latest_per_key would choose, for tables with large columns:
    the winners are found by ``order`` and the unique ``row_id`` alone, and only
    their rows are read whole."""
    winners = df.groupBy(*keys).agg(F.max(F.struct(*order, row_id)).alias("_latest")).select(f"_latest.{row_id}")
    return df.join(broadcastable(winners), row_id, "left_semi")
