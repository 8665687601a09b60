"""Arrow-batch helpers shared by the operators of this package."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from lodestat.sources.tables import small_batches


def gathered(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[pa.RecordBatch]:
    """Batches joined to ones of at least so many bytes, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= least_bytes:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def append_columns(df: DataFrame, columns: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], least_bytes: int = 0) -> DataFrame:
    """``df`` with the columns of the DDL string ``columns`` appended, one
    array per column from ``compute`` for every Arrow batch, or for several of
    ``least_bytes`` together.  Columns of the same names that ``df`` already has
    are replaced."""
    added = _parse_datatype_string(columns)
    kept = df.drop(*added.names)
    small_batches(df)
    width = len(kept.columns)
    order = [*kept.columns, *(c for c in added.names if c in df.columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, least_bytes):
            arrays = [batch.column(i) for i in range(width)]
            yield pa.RecordBatch.from_arrays([*arrays, *compute(batch)], names=names)

    names = [*kept.columns, *added.names]
    schema = StructType([*kept.schema.fields, *(StructField(f.name, f.dataType, True) for f in added.fields)])
    return df.select(*order).mapInArrow(run, schema)


def per_worker(key, build: Callable):
    """``build()``, made once per Python worker.  Functions reach the workers
    by value, each task with fresh globals, so what outlives a task is kept in
    a module of its own."""
    kept = sys.modules.setdefault("_lodestat_worker", types.ModuleType("_lodestat_worker")).__dict__
    if key not in kept:
        kept[key] = build()
    return kept[key]


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The strings of a column, null as the empty string."""
    return [t or "" for t in batch.column(column).to_pylist()]


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow list<int32> column from little-endian 32-bit ids, one byte
    string per row."""
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
    values = np.frombuffer(b"".join(encoded), "<i4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
