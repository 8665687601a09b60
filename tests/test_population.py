"""Population jobs against a plain-Python reading of the same responses."""

import gzip
import json
import math
import os
from datetime import datetime

import pytest

from lodestat.functions.payloads import classify_body
from lodestat.operators.snapshots import finished_versions
from lodestat.plans import observations
from lodestat.plans import population as pop
from lodestat.sources.tables import read_table

WS = "".join(c for c in map(chr, range(0x3100)) if c.isspace())


def _py_records(doc):
    out = []
    for rec in doc["data"]:
        y, p = rec.get("Year"), rec.get("Population")
        out.append((rec.get("Nation ID").strip(WS) if rec.get("Nation ID") is not None else None,
                    rec.get("Nation").strip(WS) if rec.get("Nation") is not None else None,
                    int(float(y)) if y is not None else None,
                    int(float(p)) if p is not None else None))
    return out


def _py_history(rows):
    out = []
    for r in rows:
        if r.status != 200:
            continue
        text, reason = classify_body(r.body, r.content_encoding)
        if reason is None:
            out += [(r.response_id, r.object_key) + rec for rec in _py_records(json.loads(text))]
    return sorted(out, key=str)


def test_history_matches_python(spark, sf01):
    responses = read_table(spark, sf01, "api_responses")
    expected = _py_history(responses.collect())
    got = sorted(((r.response_id, r.object_key, r.nation_id, r.nation, r.year, r.population)
                  for r in pop.population_history(responses).collect()), key=str)
    assert got == expected


def test_records_are_the_latest_valid_document(spark, sf01):
    responses = read_table(spark, sf01, "api_responses")
    rows = [r for r in responses.collect() if r.status == 200 and r.object_key == pop.MAIN_OBJECT_KEY
            and classify_body(r.body, r.content_encoding)[1] is None]
    latest = max(rows, key=lambda r: (r.requested_at, r.response_id))
    expected = sorted(_py_records(json.loads(classify_body(latest.body, latest.content_encoding)[0])), key=str)
    got = sorted(((r.nation_id, r.nation, r.year, r.population)
                  for r in pop.population_records(responses).collect()), key=str)
    assert got == expected


SCHEMA = ("response_id long, endpoint string, object_key string, requested_at timestamp, attempt int, "
          "status int, content_encoding string, body binary")


def _doc(records, pretty=False):
    return json.dumps({"source": "made up for the test", "data": records}, indent=2 if pretty else None).encode()


def _fixture(spark):
    recs = [{"Nation ID": "N1", "Nation": " Testland ", "Year": str(y), "Population": p}
            for y, p in [(2013, 300000000.0), (2014, 302000000.0), (2015, 304000000.0),
                         (2016, 306000000.0), (2017, 308000000.0), (2018, 310000000.0),
                         (2019, 999000000.9)]]
    t = datetime(2026, 7, 1)
    k = pop.MAIN_OBJECT_KEY
    rows = [
        (1, "e", k, t, 1, 200, None, _doc(recs[:2])),                        # older document
        (2, "e", k, t.replace(day=2), 1, 200, "gzip", gzip.compress(_doc(recs, pretty=True))),
        (3, "e", k, t.replace(day=3), 1, 200, None, _doc(recs)[:40]),        # truncated: skipped
        (4, "e", k, t.replace(day=4), 1, 503, None, None),                   # not accepted
        (5, "e", k, t.replace(day=5), 1, 200, "gzip", b"not gzip"),
        (6, "e", k, t.replace(day=6), 1, 200, None, b'{"data": [1, 2]}'),
        (7, "e", k, t.replace(day=7), 1, 200, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_stats_of_fixture(spark):
    stats = pop.population_stats(pop.population_records(_fixture(spark))).first()
    assert stats.mean_population == pytest.approx(305000000.0)
    assert stats.stddev_population == pytest.approx(3741657.3867, rel=1e-9)
    fmt = pop.format_population_stats(pop.population_stats(pop.population_records(_fixture(spark)))).first()
    assert (fmt.mean_population, fmt.stddev_population) == ("305,000,000.00", "3,741,657.39")


def test_records_cleaned(spark):
    got = pop.population_records(_fixture(spark)).orderBy("year").collect()
    assert [r.year for r in got] == list(range(2013, 2020))
    assert got[0].nation == "Testland"
    assert got[-1].population == 999000000      # truncated toward zero


def test_quarantine_reasons(spark):
    got = {r.response_id: r.reason for r in pop.quarantine_documents(_fixture(spark)).collect()}
    assert got == {3: "bad_json", 5: "bad_encoding", 6: "no_data", 7: "no_body"}


def test_record_keys_are_normalised(spark):
    # A document made up for the test, with padded and differently cased keys.
    body = b'{"data": [{" NATION ID": "N1", "nation": "Testland", "Year ": 2014, "population": 7.9, "Other": {"a": 1}}]}'
    rows = [(1, "e", pop.MAIN_OBJECT_KEY, datetime(2026, 7, 1), 1, 200, None, body)]
    got = [tuple(r) for r in pop.population_records(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("N1", "Testland", 2014, 7, None)]


def test_scan_reports_files_that_are_not_documents(spark, scratch):
    # Files made up for the test, all but the first deliberately broken.
    files = {"1.json": _doc([{"Nation ID": "N1", "Year": "2014", "Population": 5}], pretty=True), "2.json": b'{"data": []} x',
             "3.json": b"[]", "4.json": b"", "5.json": b'{"data": [NaN]}'}
    os.makedirs(f"{scratch}/files")
    for name, content in files.items():
        with open(f"{scratch}/files/{name}", "wb") as f:
            f.write(content)
    got = [tuple(r) for r in pop.scan_population_files(spark, f"{scratch}/files", f"{scratch}/report").collect()]
    assert got == [(1, "N1", None, 2014, 5)]
    report = {r.file_name: r.reason for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report == {"2.json": "bad_json", "3.json": "no_data", "4.json": "no_body", "5.json": "bad_json"}


def test_lasting_tables_are_replaced_or_appended_to(spark, sf001, scratch):
    history = [pop.run_population_history(spark, sf001, f"{scratch}/history").count() for _ in range(2)]
    assert history[0] == history[1] > 0
    clean = [observations.run_clean_observations(spark, sf001, f"{scratch}/clean").count() for _ in range(2)]
    assert clean[0] == clean[1] == read_table(spark, sf001, "observations").count()
    assert finished_versions(spark, f"{scratch}/clean") == [1, 2]


def test_empty_and_single_year_stats(spark):
    df = spark.createDataFrame([("N", "n", 2014, 5)], "nation_id string, nation string, year int, population long")
    one = pop.population_stats(df).first()
    assert one.mean_population == 5.0 and one.stddev_population is None
    none = pop.population_stats(df.where("year > 3000")).first()
    assert none.mean_population is None and none.stddev_population is None


def test_format_rounding_half_even_on_binary_value(spark):
    vals = [0.125, 0.375, 2.675, 1234567.005, -1234.5, 1e15 + 0.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    from lodestat.functions.formatting import format_thousands
    got = [r.t for r in df.select(format_thousands("x").alias("t")).collect()]
    assert got == [f"{v:,.2f}" for v in vals]


def test_revisions(spark):
    t = datetime(2026, 7, 1)
    hist = spark.createDataFrame(
        [(1, "k", t, "N", "n", 2014, 10), (2, "k", t.replace(day=2), "N", "n", 2014, 12),
         (2, "k", t.replace(day=2), "N", "n", 2014, 11), (3, "k", t.replace(day=3), "N", "n", 2014, 12)],
        "response_id long, object_key string, called_at timestamp, nation_id string, nation string, "
        "year int, population long")
    r = pop.population_revisions(hist).first()
    assert (r.first_population, r.last_population, r.n_documents, r.n_values) == (10, 12, 3, 3)


def test_landed_contents_latest_accepted(spark):
    got = {r.object_key: r for r in pop.landed_contents(_fixture(spark)).collect()}[pop.MAIN_OBJECT_KEY]
    assert got.response_id == 7 and got.content is None
    assert (got.n_accepted, got.n_rejected) == (5, 2)      # the gzip body that does not unpack is not accepted


def test_stats_match_python(spark, sf01):
    responses = read_table(spark, sf01, "api_responses")
    recs = [r for r in pop.population_records(responses).collect() if r.year is not None and 2013 <= r.year <= 2018]
    vals = [r.population for r in recs]
    mean = sum(vals) / len(vals)
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
    s = pop.population_stats(pop.population_records(responses)).first()
    assert s.mean_population == pytest.approx(mean) and s.stddev_population == pytest.approx(sd)


def _py_current_records(responses_rows, key):
    rows = [r for r in responses_rows if r.status == 200 and r.object_key == key
            and classify_body(r.body, r.content_encoding)[1] is None]
    if not rows:
        return []
    latest = max(rows, key=lambda r: (r.requested_at, r.response_id))
    return _py_records(json.loads(classify_body(latest.body, latest.content_encoding)[0]))


def test_series_with_population_matches_python(spark, sf01):
    from lodestat.plans import reports
    from lodestat.plans.observations import clean_observations, read_observations
    responses = read_table(spark, sf01, "api_responses")
    recs = _py_current_records(responses.collect(), pop.MAIN_OBJECT_KEY)
    clean = clean_observations(read_observations(spark, sf01))
    for series_id, job in (("PRS30006032", reports.run_series_with_population),
                           (None, reports.run_series_with_population_all)):
        left = clean.where("period = 'Q01'")
        if series_id:
            left = left.where(f"series_id = '{series_id}'")
        left = [(r.series_id, r.year, r.period, r.value) for r in left.collect()]
        expected = sorted(((s, y, p, v, pop_) for s, y, p, v in left for (_, _, yr, pop_) in recs
                           if y is not None and y == yr), key=str)
        got = sorted((tuple(r) for r in job(spark, sf01).collect()), key=str)
        assert got == expected


def test_stats_by_nation_and_range_match_python(spark, sf01):
    responses = read_table(spark, sf01, "api_responses")
    rows = responses.collect()
    keys = {r.object_key for r in rows}
    expected = {}
    for key in keys:
        by_nation = {}
        for nid, _, year, p in _py_current_records(rows, key):
            if year is not None and 2013 <= year <= 2018:
                by_nation.setdefault(nid, []).append(p)
        for nid, vals in by_nation.items():
            mean = sum(vals) / len(vals)
            sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) if len(vals) > 1 else None
            expected[(key, nid)] = (len(vals), mean, sd)
    got = {(r.object_key, r.nation_id): (r.n_years, r.mean_population, r.stddev_population)
           for r in pop.population_stats_by_nation(responses).collect()}
    assert got.keys() == expected.keys()
    for k, (n, mean, sd) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(mean)
        assert (got[k][2] is None) == (sd is None) and (sd is None or got[k][2] == pytest.approx(sd))
    in_range = sorted(((r.nation_id, r.year, r.population) for r in
                       pop.run_population_in_range(spark, sf01).collect()), key=str)
    exp = sorted(((nid, y, p) for nid, _, y, p in _py_current_records(rows, pop.MAIN_OBJECT_KEY)
                  if y is not None and 2013 <= y <= 2018), key=str)
    assert in_range == exp


def test_series_join_on_fixture(spark):
    from lodestat.plans.observations import clean_observations
    from lodestat.plans.reports import series_with_population
    obs_rows = [("PRS30006032", 2012, "Q01", "1.5"), ("PRS30006032", 2013, "Q01", "0.5"),
                ("PRS30006032", 2013, "Q02", "2.0"), ("PRS30006032", 2014, "Q01", "-0.25"),
                ("PRS30006032", 2018, "Q01", "1.0"), ("S_TIE", 2014, "Q01", "3.0")]
    obs = spark.createDataFrame([(s, y, p, v, None, "k", None) for s, y, p, v in obs_rows],
                                "series_id string, year int, period string, value string, footnote_codes string, "
                                "source_key string, landed_at timestamp")
    got = sorted(tuple(r) for r in series_with_population(
        clean_observations(obs), pop.population_records(_fixture(spark))).collect())
    assert got == [("PRS30006032", 2013, "Q01", 0.5, 300000000), ("PRS30006032", 2014, "Q01", -0.25, 302000000),
                   ("PRS30006032", 2018, "Q01", 1.0, 310000000)]


def test_latest_document_is_found_without_its_body(spark):
    """Bodies are large; the aggregation that finds the latest one must not carry them."""
    for df in (pop.landed_contents(_fixture(spark)), pop.population_stats_by_nation(_fixture(spark))):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Aggregate" in line and "body" in line]
