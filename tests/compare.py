"""Helpers that compare a Spark result with DuckDB SQL over the same
Parquet tables, as bags of rows with a tolerance for floating point."""

from __future__ import annotations

import math
import os
from datetime import date

import duckdb
import pandas as pd

TABLES = ["observations", "api_responses", "listing_pages", "file_probes", "sync_state",
          "stored_objects", "arrivals"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if type(v) is date:
        return pd.Timestamp(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 4) if isinstance(x, float) else x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def assert_same_bag(spark_df, duck_df: pd.DataFrame, rel_tol: float = 1e-9):
    columns = list(spark_df.columns)
    left = rows_of(spark_rows(spark_df), columns)
    right = rows_of(duck_df, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
