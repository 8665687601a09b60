"""Streams fed in two parts with a restart in between end where the batch
jobs end, without counting any row twice."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lodestat.plans import observations as obs
from lodestat.plans import series_reports as sr
from lodestat.plans import population as pop
from lodestat.sources.tables import read_table
from lodestat.streaming import arrivals as arr
from lodestat.streaming import observations as sobs
from lodestat.streaming import population as spop
from lodestat.streaming.common import read_stream


def _split_into(df, folder, seed=3):
    """Write ``df`` as two landed parts; returns a function landing part n."""
    first, second = df.randomSplit([0.5, 0.5], seed=seed)

    def land(n):
        (first if n == 1 else second).write.mode("overwrite").parquet(os.path.join(folder, f"part{n}"))
    return land


@pytest.fixture()
def landed(spark, sf01, scratch):
    rows = read_table(spark, sf01, "observations")
    src = os.path.join(scratch, "landing")
    return rows, src, _split_into(rows, src)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _approx_same_totals(a, b):
    rounded = lambda df: df.select("series_id", "year", F.round("total_value", 6).alias("t"), "n_rows")
    _same(rounded(a), rounded(b))


def test_yearly_totals_stream_survives_restart(spark, landed, scratch):
    rows, src, land = landed
    schema = rows.schema
    ckpt, table = f"{scratch}/ckpt", f"{scratch}/table"
    land(1)
    sobs.stream_yearly_totals(read_stream(spark, src + "/*", schema), table, ckpt)
    land(2)
    out = sobs.stream_yearly_totals(read_stream(spark, src + "/*", schema), table, ckpt)
    _approx_same_totals(out, sr.yearly_totals(obs.clean_observations(rows)))
    # Running again with nothing new changes nothing.
    again = sobs.stream_yearly_totals(read_stream(spark, src + "/*", schema), table, ckpt)
    _same(again, out)


def test_current_observations_stream_survives_restart(spark, landed, scratch):
    rows, src, land = landed
    ckpt, table = f"{scratch}/ckpt", f"{scratch}/table"
    land(2)
    sobs.stream_current_observations(read_stream(spark, src + "/*", rows.schema), table, ckpt)
    land(1)
    out = sobs.stream_current_observations(read_stream(spark, src + "/*", rows.schema), table, ckpt)
    _same(out, obs.current_observations(rows))


def test_best_year_stream_equals_batch(spark, landed, scratch):
    rows, src, land = landed
    land(1)
    land(2)
    out = sobs.stream_best_year(read_stream(spark, src + "/*", rows.schema, max_files_per_trigger=1),
                                f"{scratch}/totals", f"{scratch}/report", f"{scratch}/ckpt")
    expected = sr.best_year(obs.clean_observations(rows))
    j = out.alias("a").join(expected.alias("b"), "series_id", "full_outer")
    assert j.where(~F.col("a.year").eqNullSafe(F.col("b.year"))).count() == 0
    assert out.count() == expected.count()


def test_arrival_streams(spark, sf01, scratch):
    rows = read_table(spark, sf01, "arrivals")
    src = os.path.join(scratch, "landing")
    land = _split_into(rows, src)
    land(1)
    dedup = lambda: arr.stream_to_files(arr.unique_arrivals(read_stream(spark, src + "/*", rows.schema)),
                                        f"{scratch}/dedup", f"{scratch}/ckpt_d", "dedup_test")
    dedup()
    land(2)
    _same(dedup(), rows.distinct().select("message_id", "object_key", "event_name", "size", "arrived_at"))
    counts = arr.stream_arrival_counts(read_stream(spark, src + "/*", rows.schema), f"{scratch}/counts",
                                       f"{scratch}/ckpt_c")
    expected = rows.distinct().groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_messages"), F.max("arrived_at").alias("last_arrived_at"),
        F.sum("size").alias("total_size"))
    _same(counts, expected)
    watched = arr.stream_to_files(arr.watched_arrivals(read_stream(spark, src + "/*", rows.schema)),
                                  f"{scratch}/watched", f"{scratch}/ckpt_w", "watched_test")
    assert watched.count() == rows.where(F.col("object_key").startswith("population/")).count()


def test_population_history_stream_exactly_once(spark, sf01, scratch):
    rows = read_table(spark, sf01, "api_responses")
    src = os.path.join(scratch, "landing")
    land = _split_into(rows, src)
    run = lambda: spop.stream_population_history(read_stream(spark, src + "/*", rows.schema),
                                                 f"{scratch}/hist", f"{scratch}/quar", f"{scratch}/ckpt")
    land(1)
    run()
    land(2)
    history, quarantine = run()
    _same(history, pop.population_history(rows))
    _same(quarantine, pop.quarantine_documents(rows))


def test_report_refresh_only_on_arrivals(spark, sf01, scratch):
    rows = read_table(spark, sf01, "arrivals")
    src = os.path.join(scratch, "landing")
    obs_path = os.path.join(sf01, "observations.parquet")
    resp_path = os.path.join(sf01, "api_responses.parquet")
    rows.where(~F.col("object_key").startswith("population/")).write.parquet(f"{src}/part1")
    run = lambda: spop.stream_report_refresh(read_stream(spark, src + "/*", rows.schema), obs_path, resp_path,
                                             f"{scratch}/out", f"{scratch}/ckpt")
    assert run().count() == 0
    rows.where(F.col("object_key").startswith("population/")).write.parquet(f"{src}/part2")
    log = run().collect()
    assert len(log) == 1 and log[0].n_arrivals == rows.where(F.col("object_key").startswith("population/")).count()
    assert run().count() == 1


STREAM_SQL = [
    (arr.run_arrivals_filtered, arr.ARRIVALS_FILTERED_SQL),
    (arr.run_arrivals_dedup, arr.ARRIVALS_DEDUP_SQL),
    (arr.run_arrival_counts_stream, arr.ARRIVAL_COUNTS_SQL),
    (sobs.run_yearly_totals_stream, sr.YEARLY_TOTALS_SQL),
    (sobs.run_best_year_stream, sr.BEST_YEAR_SQL),
    (sobs.run_current_observations_stream, obs.CURRENT_OBSERVATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_SQL, ids=[j.__name__ for j, _ in STREAM_SQL])
def test_stream_end_state_matches_sql(spark, table_dir, job, sql):
    from tests.compare import assert_same_bag, duck
    assert_same_bag(job(spark, table_dir), duck(table_dir, sql))


def test_failed_refresh_is_replayed_once(spark, sf01, scratch):
    rows = read_table(spark, sf01, "arrivals").where(F.col("object_key").startswith("population/"))
    src = os.path.join(scratch, "landing")
    rows.write.parquet(f"{src}/part1")
    resp_path = os.path.join(sf01, "api_responses.parquet")
    run = lambda obs_path: spop.stream_report_refresh(read_stream(spark, src + "/*", rows.schema), obs_path,
                                                      resp_path, f"{scratch}/out", f"{scratch}/ckpt")
    with pytest.raises(Exception):
        run(os.path.join(scratch, "no-such-table"))     # the refresh fails inside the micro-batch
    log = run(os.path.join(sf01, "observations.parquet")).collect()
    assert [r.batch_id for r in log] == [0] and log[0].n_arrivals == rows.count()


def test_best_year_stream_breaks_ties_like_the_batch(spark, scratch):
    # Equal totals whose sums as doubles depend on the order of their parts.
    values = [(2000, 0.3), (2000, 0.2), (2000, 0.1), (2001, 0.1), (2001, 0.2), (2001, 0.3)]
    rows = spark.createDataFrame([("S", y, f"Q0{i % 3 + 1}", str(v), None, "f", datetime(2026, 7, 1)) for i, (y, v) in enumerate(values)],
                                 "series_id string, year int, period string, value string, footnote_codes string, source_key string, landed_at timestamp")
    rows.coalesce(1).write.parquet(f"{scratch}/in")
    out = sobs.stream_best_year(read_stream(spark, f"{scratch}/in", rows.schema), f"{scratch}/totals", f"{scratch}/report", f"{scratch}/ckpt")
    assert [tuple(r) for r in out.collect()] == [("S", 2000, 0.6)]
