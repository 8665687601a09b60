"""Column functions against plain Python on generated text, and the small
operators' edge cases."""

import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodestat.functions.text import DECIMAL_PATTERN, WHITESPACE, parse_decimal, trim_ws
from lodestat.operators.relational import enrich
from lodestat.sources.store import ObjectStore, list_objects

# Text mixing white space of every kind with digits, signs and letters.
ALPHABET = WHITESPACE + string.digits + "+-.eEaN é一"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=60)


def _py_parse(s):
    if s is None:
        return None
    t = s.strip(WHITESPACE)
    return float(t) if re.match(DECIMAL_PATTERN, t) else None


@settings(max_examples=25, deadline=None)
@given(texts)
def test_trim_and_parse_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(trim_ws("s").alias("t"), parse_decimal("s").alias("v")).collect()
    assert [r.t for r in got] == [None if v is None else v.strip(WHITESPACE) for v in values]
    assert [r.v for r in got] == [_py_parse(v) for v in values]


def test_enrich_null_keys_match_nothing_and_clashes_raise(spark):
    facts = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "d")], "year int, s string")
    dim = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (None, 99)], "year int, population long")
    got = sorted((r.s, r.population) for r in enrich(facts, dim, on="year").collect())
    assert got == [("a", 10), ("c", 20), ("c", 21), ("d", 20), ("d", 21)]
    clash = spark.createDataFrame([(1, "x")], "year int, s string")
    with pytest.raises(ValueError):
        enrich(facts, clash, on="year")
    # Beyond the broadcast limit the same rows come from a shuffle join.
    got_big = sorted((r.s, r.population) for r in enrich(facts, dim, on="year", max_broadcast_rows=1).collect())
    assert got_big == got


def test_large_population_and_empty_document(spark):
    import json
    from datetime import datetime
    from lodestat.plans import population as pop
    t = datetime(2026, 7, 1)
    k = pop.MAIN_OBJECT_KEY
    big = json.dumps({"data": [{"Nation ID": "N", "Nation": "n", "Year": 2014, "Population": 3000000000.7},
                               {"Nation ID": "N", "Nation": "n", "Year": "2015", "Population": -2.5}]}).encode()
    schema = ("response_id long, endpoint string, object_key string, requested_at timestamp, attempt int, "
              "status int, content_encoding string, body binary")
    rows = spark.createDataFrame([(1, "e", k, t, 1, 200, None, big)], schema)
    got = sorted((r.year, r.population) for r in pop.population_records(rows).collect())
    assert got == [(2014, 3000000000), (2015, -2)]
    empty = spark.createDataFrame([(2, "e", k, t, 1, 200, None, b'{"data": []}')], schema)
    assert pop.population_records(empty).count() == 0
    assert pop.quarantine_documents(empty).count() == 0


def test_store_inventory_lists_hidden_and_empty_objects(spark, scratch):
    store = ObjectStore(f"{scratch}/store")
    for key, data in [("mirror/h/ts/a.txt", b"abc"), ("mirror/h/ts/_tmp_1", b""), ("mirror/h/ts/.partial", b"x"),
                      ("mirror/h/ts/sub/b", b"bb"), ("other/c", b"c")]:
        store.put(key, [data])
    prefixes = spark.createDataFrame([("mirror/h/",), ("missing/",)], "prefix string")
    got = {r.object_key: r.size for r in list_objects(prefixes, store).collect()}
    assert got == {"mirror/h/ts/a.txt": 3, "mirror/h/ts/_tmp_1": 0, "mirror/h/ts/.partial": 1, "mirror/h/ts/sub/b": 2}
    assert store.delete("mirror/h/ts/a.txt") and not store.delete("mirror/h/ts/a.txt")


def test_totals_do_not_depend_on_row_order(spark):
    from lodestat.plans.series_reports import best_year
    for values in ([0.1, 0.2, 0.3], [0.3, 0.2, 0.1]):
        rows = [("s", 2001, v) for v in values] + [("s", 2000, v) for v in reversed(values)] + [("t", 1999, 1e30), ("t", 1998, 1.0)]
        found = {r.series_id: r.year for r in best_year(spark.createDataFrame(rows, "series_id string, year int, value double")).collect()}
        assert found == {"s": 2000, "t": 1999}


def test_whole_numbers_are_truncated(spark):
    from pyspark.sql import functions as F

    from lodestat.functions.text import to_bigint_truncated
    cases = {"12.9999999": 12, "-3.7": -3, "9007199254740993": 9007199254740993, " 5.0 ": 5, "x": None, "NaN": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", to_bigint_truncated(F.col("t")).alias("n"))
    assert {r.t: r.n for r in df.collect()} == cases


def test_json_that_is_none():
    from lodestat.functions.payloads import classify_body
    assert classify_body(b"NaN", None)[1] == "bad_json"
    assert classify_body(b"[" * 200_000, None)[1] == "bad_json"


def test_join_of_few_large_keys_uses_many_tasks(spark):
    from pyspark.sql import functions as F
    facts = spark.range(3000).select((F.col("id") % 3).alias("year"), F.col("id").alias("fact"))
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c"), (5, "d")], "year long, name string")
    for how in ("inner", "left"):
        small, large = (enrich(facts, dim, "year", how, max_broadcast_rows=n) for n in (10, 1))
        assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert large.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


class WatchedStore(ObjectStore):
    """Notes which task lists which folder."""

    def list_folder(self, folder):
        import uuid

        from pyspark import TaskContext
        with open(f"{self.root}-log/{TaskContext.get().partitionId()}-{uuid.uuid4().hex}", "w"):
            return super().list_folder(folder)


def test_one_prefix_is_listed_by_many_tasks(spark, scratch):
    import os
    store = WatchedStore(f"{scratch}/store")
    os.makedirs(f"{scratch}/store-log")
    keys = {f"mirror/{d}/{s}/{name}" for d in range(5) for s in ("_tmp", ".hidden", "x") for name in ("a.txt", "_b", ".c", "empty")}
    for key in keys | {"other/z"}:
        store.put(key, [b"" if key.endswith("empty") else b"12"])
    found = {r.object_key: r.size for r in list_objects(spark.createDataFrame([("mirror/",)], "prefix string"), store).collect()}
    assert found == {key: 0 if key.endswith("empty") else 2 for key in keys}
    listings = os.listdir(f"{scratch}/store-log")
    assert len(listings) == 1 + 5 + 15 and len({name.split("-")[0] for name in listings}) > 5
