"""Histories, suspect values, document fields and directory sizes, held against
SQL or plain Python over whole tables."""

import gzip
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lodestat.plans import documents, mirror, observations, reports, series_reports
from lodestat.plans import population as pop
from lodestat.sources.tables import read_table
from tests.compare import assert_same_bag, duck
from tests.test_snapshots import _files


@pytest.mark.parametrize("job,sql", [(observations.run_observation_versions, observations.OBSERVATION_VERSIONS_SQL),
                                     (series_reports.run_suspect_values, series_reports.SUSPECT_VALUES_SQL)], ids=["versions", "suspects"])
def test_matches_sql(spark, table_dir, job, sql):
    found = job(spark, table_dir)
    assert_same_bag(found, duck(table_dir, sql))
    assert found.count() > 0


def test_history_takes_in_late_landings(spark, scratch):
    row = lambda value, day, year=2000: ("S", year, "Q01", value, None, "f", datetime(2026, 7, day))
    schema = ("series_id string, year int, period string, value string, footnote_codes string, source_key string, landed_at timestamp")
    rows = [row("1", 1), row("2", 3), row("2", 3), row("NA", 5), row("7", 2, None), row("4", 4, 2001)]
    folder, table = f"{scratch}/data", f"{scratch}/versions"

    def run(n):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}{n}/observations.parquet")
        return {(r.year, r.valid_from.day): (r.value, r.valid_to and r.valid_to.day)
                for r in observations.run_observation_versions(spark, f"{folder}{n}", table).collect()}

    assert run(1) == {(2000, 1): (1.0, 3), (2000, 3): (2.0, 5), (2000, 5): (None, None), (2001, 4): (4.0, None)}
    before = _files(table)
    run(2)
    assert _files(table) == before
    rows.append(row("2", 2))            # landed late: the value was 2 a day earlier
    assert run(3) == {(2000, 1): (1.0, 2), (2000, 2): (2.0, 5), (2000, 5): (None, None), (2001, 4): (4.0, None)}


def test_report_replay_equals_reports_of_the_day(spark, sf01):
    rows, responses = observations.read_observations(spark, sf01), read_table(spark, sf01, "api_responses")
    found = reports.report_replay(rows, responses).collect()
    by_document = defaultdict(set)
    for r in found:
        by_document[r.response_id, r.called_at].add((r.year, r.value, r.population, r.value_now))
    now = {r.year: r.value for r in observations.current_observations(rows).where("series_id = 'PRS30006032' and period = 'Q01'").collect()}
    assert len(found) == sum(map(len, by_document.values())) and len(by_document) > 20
    for (response_id, called_at), said in sorted(by_document.items())[::12]:
        then = observations.current_observations(rows.where(F.col("landed_at") <= F.lit(called_at)))
        records = pop.document_records(pop.valid_documents(responses.where(F.col("response_id") == response_id)), [])
        assert said == {(r.year, r.value, r.population, now[r.year]) for r in reports.series_with_population(then, records).collect()}


def test_document_fields(spark):
    t = datetime(2026, 7, 1)
    bodies = ['{"a": [1, "x", {"b": null}], "a b": true}', '{"a b": false, "a": [2.5], "a": []}', "[[], 1e999]", '"only text"', "{}{}", "\ud83d", "null"]
    rows = [(i, "e", "k", t.replace(day=i + 1), 1, 200, None, b.encode("utf-8", "surrogatepass")) for i, b in enumerate(bodies)]
    rows += [(20, "e", "k", t, 1, 404, None, b"{}"), (21, "e", "z", t, 1, 200, "gzip", gzip.compress(b'{"\\ud800": 0}')),
             (22, "e", "k", t, 1, 200, "gzip", b"{}"), (23, "e", "k", t, 1, 200, None, None)]
    log = spark.createDataFrame(rows, "response_id long, endpoint string, object_key string, requested_at timestamp, attempt int, "
                                      "status int, content_encoding string, body binary")
    shapes = documents.document_shapes(log)
    assert {r.response_id: r.reason for r in shapes.where("reason is not null").collect()} == {4: "bad_json", 5: "bad_encoding", 23: "no_body"}
    found = {(r.object_key, r.path, r.type): (r.n_documents, r.n_values, r.first_seen_at.day, r.last_seen_at.day)
             for r in documents.document_fields(shapes).collect()}
    assert found == {
        ("k", "$", "object"): (2, 2, 1, 2), ("k", "$", "array"): (1, 1, 3, 3), ("k", "$", "string"): (1, 1, 4, 4), ("k", "$", "null"): (1, 1, 7, 7),
        ("k", "$.a", "array"): (2, 2, 1, 2), ("k", "$.a[]", "number"): (1, 1, 1, 1), ("k", "$.a[]", "string"): (1, 1, 1, 1),
        ("k", "$.a[]", "object"): (1, 1, 1, 1), ("k", "$.a[].b", "null"): (1, 1, 1, 1), ("k", "$.a b", "boolean"): (2, 2, 1, 2),
        ("k", "$[]", "array"): (1, 1, 3, 3), ("k", "$[]", "number"): (1, 1, 3, 3), ("z", "$", "object"): (1, 1, 1, 1), ("z", "$.?", "number"): (1, 1, 1, 1)}


def test_directory_usage(spark, table_dir):
    plan = mirror._plan(spark, table_dir)
    size = {r.url: r.content_length for r in plan.probes.collect()}
    action = {r.url: r.action for r in plan.changes.collect()}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in plan.keys.collect():
        names, n = r.rel_path.split("/"), size.get(r.url)
        for depth in range(len(names)):
            row = expected[r.root, "".join(f"{name}/" for name in names[:depth])]
            for i, more in enumerate((1, n is None, n or 0, (n or 0) * (action[r.url] in ("insert", "update")))):
                row[i] += more
    found = {(r.root, r.directory): [r.n_files, r.n_unsized, r.total_bytes, r.copy_bytes] for r in mirror.run_directory_usage(spark, table_dir).collect()}
    assert found == dict(expected) and len(found) > 5
