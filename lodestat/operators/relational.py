"""Joins whose small side is checked before it is sent to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

# Largest table that a join sends to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 << 20
# Parts that a key's rows are dealt to when both sides of a join are large.
SALTS = 16


def checked_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool]:
    """Materialise ``dim`` in the checkpoint folder and report whether it has
    at most ``max_rows`` rows and ``max_bytes`` bytes, which is the proof a
    broadcast needs."""
    saved = dim.checkpoint(eager=True)
    size = F.lit(0)
    for field in saved.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(column), F.lit(0))
        else:
            size = size + (8 if isinstance(field.dataType, NumericType) else F.octet_length(F.to_json(F.struct(column))))
    rows, total = saved.agg(F.count("*"), F.sum(size)).first()
    return saved, rows <= max_rows and (total or 0) <= max_bytes


def broadcastable(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` saved in the checkpoint folder, marked for broadcast when it is
    small.  Use it for the small side of a join on a low-cardinality key (a crawl
    root, a key prefix), where a shuffle join would send every row of one key
    value to one task."""
    saved, small = checked_small(df, max_rows)
    return F.broadcast(saved) if small else saved


def enrich(facts: DataFrame, dim: DataFrame, on: str, how: str = "inner",
           max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Equi-join (inner or left) facts with a dimension on one key column; the
    key appears once in the output and repeated keys on either side multiply
    rows.  Null keys match nothing.  Clashing non-key column names raise.

    The dimension is broadcast only after its size has been checked.  Otherwise
    both sides shuffle, and the facts of each key are dealt to SALTS parts that
    meet a copy of the dimension's rows each: keys such as years are few and
    large, and would leave most tasks without work.
    """
    clash = (set(facts.columns) & set(dim.columns)) - {on}
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}")
    dim, small = checked_small(dim, max_broadcast_rows)
    if small:
        return facts.join(F.broadcast(dim), on=on, how=how)
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(SALTS)).cast("int"))
    copies = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [on, "_salt"], how).drop("_salt")
