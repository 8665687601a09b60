"""Decoding of HTTP response bodies.

Spark has no gzip function and its JSON reader does not say why a text is
not a usable document, so these two steps run as Arrow-batched pandas UDFs
over the response column.  Flattening the accepted documents is done by
Spark (from_json and inline).
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField, StructType

DECODED_TYPE = StructType([
    StructField("text", StringType()),
    StructField("reason", StringType()),
])


def gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of a gzip stream, chunk by chunk.  Raises when it is corrupt
    or ends too early; an empty stream is empty."""
    member, padding = None, b""
    for chunk in chunks:
        while chunk := chunk if member else chunk.lstrip(padding):
            member = member or zlib.decompressobj(wbits=31)
            yield member.decompress(chunk)
            # Zeros may stand behind a member.
            chunk, member, padding = (member.unused_data, None, b"\0") if member.eof else (b"", member, padding)
    if member is not None:
        raise EOFError("the gzip stream ends too early")


def _no_constant(name: str):
    """NaN and Infinity are not JSON."""
    raise ValueError(f"{name} is not JSON")


def read_json_body(body, encoding) -> tuple[str | None, object, str | None]:
    """(text, value, reason) of a response body.  reason is None when the body,
    gunzipped when the encoding is gzip, is UTF-8 text of one JSON value."""
    if body is None or len(body) == 0:
        return None, None, "no_body"
    data = bytes(body)
    try:
        text = (b"".join(gunzip([data])) if encoding == "gzip" else data).decode("utf-8")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None, None, "bad_encoding"
    try:
        # Whole numbers are not turned into integers, which have a digit limit.
        return text, json.loads(text, parse_constant=_no_constant, parse_int=float), None
    except (ValueError, RecursionError):
        return text, None, "bad_json"


def classify_body(body, encoding) -> tuple[str | None, str | None]:
    """(text, reason) for one response body.  reason is None for a usable
    population document: a JSON object whose ``data`` is an array of objects."""
    text, doc, reason = read_json_body(body, encoding)
    if reason is None:
        records = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
            reason = "no_data"
    return text, reason


@F.pandas_udf(StringType())
def _body_reason(body: pd.Series, encoding: pd.Series) -> pd.Series:
    return pd.Series([classify_body(b, e)[1] for b, e in zip(body, encoding)], dtype=object)


_body_reason = _body_reason.asNondeterministic()


def body_reason(body: Column | str, encoding: Column | str) -> Column:
    """Why a body is no usable population document, null when it is one."""
    return _body_reason(body, encoding)


@F.pandas_udf(BooleanType())
def _unpacks(body: pd.Series) -> pd.Series:
    return pd.Series([b is None or content_bytes(b, "gzip") is not None for b in body], dtype=bool)


def is_accepted(responses: DataFrame) -> Column:
    """Whether a response's body is to be stored: only with status 200, and not
    when it is gzip-encoded and does not unpack, since its download failed.  A log
    without bodies is judged by its ``error`` column, if it has one."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    if "body" not in responses.columns:
        return ok & F.col("error").isNull() if "error" in responses.columns else ok
    return ok & _unpacks(F.when(ok & (F.col("content_encoding") == "gzip"), F.col("body")))


@F.pandas_udf(DECODED_TYPE)
def _decode_body(body: pd.Series, encoding: pd.Series) -> pd.DataFrame:
    pairs = [classify_body(b, e) for b, e in zip(body, encoding)]
    return pd.DataFrame(pairs, columns=["text", "reason"])


# Spark repeats a deterministic function in every filter that uses its result.
_decode_body = _decode_body.asNondeterministic()


def decode_body(body: Column | str, encoding: Column | str) -> Column:
    """Struct (text, reason) of a response body; see classify_body."""
    return _decode_body(F.col(body) if isinstance(body, str) else body,
                        F.col(encoding) if isinstance(encoding, str) else encoding)


def content_bytes(body, encoding) -> bytes | None:
    """Stored content of a response: gunzipped when the encoding is gzip,
    otherwise the body as received; None when a gzip body is corrupt."""
    if body is None:
        return None
    data = bytes(body)
    if encoding == "gzip":
        try:
            return b"".join(gunzip([data]))
        except (OSError, EOFError, zlib.error):
            return None
    return data


@F.pandas_udf(BinaryType())
def _content(body: pd.Series, encoding: pd.Series) -> pd.Series:
    return pd.Series([content_bytes(b, e) for b, e in zip(body, encoding)], dtype=object)


def response_content(body: Column | str, encoding: Column | str) -> Column:
    """Binary content of a response; see content_bytes."""
    return _content(F.col(body) if isinstance(body, str) else body,
                    F.col(encoding) if isinstance(encoding, str) else encoding)
