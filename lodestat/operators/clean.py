"""Table cleaning: column-name normalisation and string trimming."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodestat.functions.text import normalize_name, trim_ws


class ColumnCollisionError(ValueError):
    """Two column names normalise to the same name."""


def normalized_names(names: list[str]) -> list[str]:
    """Normalised names, raising when two of them collide."""
    cleaned = [normalize_name(n) for n in names]
    clashes = sorted(n for n, c in Counter(cleaned).items() if c > 1)
    if clashes:
        raise ColumnCollisionError(f"column names collide after normalisation: {clashes}")
    return cleaned


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase every column name and turn inner spaces into '_'.
    Raises ColumnCollisionError when two names end up equal."""
    return df.toDF(*normalized_names(df.columns))


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim leading and trailing white space of the given string columns (all
    top-level string columns by default); null stays null, other columns
    are left alone."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    targets = string_cols if columns is None else set(columns) & string_cols
    return df.select(*[
        trim_ws(F.col(f"`{c}`")).alias(c) if c in targets else F.col(f"`{c}`")
        for c in df.columns
    ])


def flatten_records(df: DataFrame, field: str = "data", keep: list[str] | None = None) -> DataFrame:
    """One row per element of the array-of-structs column ``field`` and one
    column per struct field, with the ``keep`` columns repeated."""
    return df.select(*(keep or []), F.inline(F.col(field)))
