"""The shape of landed API documents, so that a changed API is noticed."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lodestat.functions.payloads import is_accepted, read_json_body
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload, write_table

FIELD = StructType([StructField("path", StringType()), StructField("type", StringType()), StructField("n", LongType())])
SHAPE = StructType([StructField("reason", StringType()), StructField("fields", ArrayType(FIELD))])
TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def value_paths(document) -> Counter:
    """(path, type) of every value in a parsed JSON document, and how often it
    occurs.  '$' is the document, '.key' a member and '[]' any element."""
    found: Counter = Counter()
    left = [("$", document)]
    while left:
        path, value = left.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            left += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", element) for element in value]
    return found


@F.pandas_udf(SHAPE)
def _shape(body: pd.Series, encoding: pd.Series) -> pd.DataFrame:
    rows = []
    for b, e in zip(body, encoding):
        _, document, reason = read_json_body(b, e)
        # Keys may hold halves of surrogate pairs, which are no text.
        fields = None if reason else [{"path": path.encode("utf-8", "replace").decode(), "type": kind, "n": n}
                                      for (path, kind), n in value_paths(document).items()]
        rows.append((reason, fields))
    return pd.DataFrame(rows, columns=["reason", "fields"])


_shape = _shape.asNondeterministic()


def document_shapes(responses: DataFrame) -> DataFrame:
    """Per accepted response: why its body is not UTF-8 text of one JSON value, or
    the paths and types of its values.  Of a key repeated in an object the last
    value counts."""
    return responses.where(is_accepted(responses)).select(
        "response_id", "object_key", "requested_at", _shape("body", "content_encoding").alias("shape")).select(
        "response_id", "object_key", "requested_at", "shape.*")


def document_fields(shapes: DataFrame) -> DataFrame:
    """The fields of each object key's documents: path, type, in how many
    documents and how often it occurs, and when these were requested."""
    return shapes.where("reason is null").select("object_key", "requested_at", F.inline("fields")).groupBy("object_key", "path", "type").agg(
        F.count("*").alias("n_documents"), F.sum("n").alias("n_values"),
        F.min("requested_at").alias("first_seen_at"), F.max("requested_at").alias("last_seen_at"))


def run_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of all landed documents; accepted responses that are not JSON
    are written to a table of their own."""
    folder = work_dir(spark, "document_fields")
    shapes = write_and_reload(document_shapes(read_table(spark, data_dir, "api_responses")), f"{folder}/shapes")
    write_table(shapes.where("reason is not null").select("response_id", "object_key", "requested_at", "reason"), f"{folder}/not_json")
    return document_fields(shapes)
