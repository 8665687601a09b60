import pytest
from pyspark.sql import functions as F

from lodestat.operators.clean import ColumnCollisionError, normalize_headers
from lodestat.plans import observations as obs
from tests.compare import assert_same_bag, duck

SQL_CASES = [
    (lambda s, d: obs.clean_observations(obs.read_observations(s, d)), obs.CLEAN_OBSERVATIONS_SQL, "clean"),
    (lambda s, d: obs.quarantine_observations(obs.read_observations(s, d)), obs.QUARANTINE_OBSERVATIONS_SQL, "quarantine"),
    (obs.run_current_observations, obs.CURRENT_OBSERVATIONS_SQL, "current"),
    (obs.run_observation_revisions, obs.OBSERVATION_REVISIONS_SQL, "revisions"),
    (obs.run_source_landings, obs.SOURCE_LANDINGS_SQL, "landings"),
    (obs.run_series_coverage, obs.SERIES_COVERAGE_SQL, "coverage"),
]


@pytest.mark.parametrize("job,sql,name", SQL_CASES, ids=[c[2] for c in SQL_CASES])
def test_matches_sql(spark, table_dir, job, sql, name):
    assert_same_bag(job(spark, table_dir), duck(table_dir, sql))


SCHEMA = ("series_id string, year int, period string, value string, footnote_codes string, "
          "source_key string, landed_at timestamp")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_cleaning_trims_unicode_space_and_parses_values(spark):
    from datetime import datetime
    t = datetime(2026, 7, 1)
    df = _rows(spark, [
        (" PRS1\t", 2000, " Q01", "  1.5\t", " R ", "k", t),
        ("PRS1", 2000, "q01", "NA", None, "k", t),
        ("PRS1", 2000, "Q01", "-", "", "k", t),
        ("PRS1", 2000, "Q01", "NaN", None, "k", t),
        ("PRS1", 2000, "Q01", "1e3", None, "k", t),
        ("PRS1　", 2000, "Q01", None, None, "k", t),
    ])
    got = obs.clean_observations(df).collect()
    assert [r.series_id for r in got] == ["PRS1"] * 6
    assert [r.value for r in got] == [1.5, None, None, None, 1000.0, None]
    assert [r.period for r in got] == ["Q01", "q01", "Q01", "Q01", "Q01", "Q01"]
    assert [r.footnote_codes for r in got] == ["R", None, "", None, None, None]


def test_cleaning_is_idempotent(spark, sf01):
    once = obs.clean_observations(obs.read_observations(spark, sf01))
    twice = obs.clean_observations(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_header_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ColumnCollisionError):
        normalize_headers(df)


def test_quarantine_reasons_in_order(spark):
    from datetime import datetime
    t = datetime(2026, 7, 1)
    df = _rows(spark, [
        ("S", None, "X99", "abc", None, "k", t),   # null year wins
        ("S", 2000, "X99", "abc", None, "k", t),   # then the period
        ("S", 2000, "Q01", "abc", None, "k", t),   # then the value
        ("S", 2000, "Q01", " NA ", None, "k", t),  # missing is not a failure
        ("S", 2000, "M13", "1.0", None, "k", t),
        ("S", 2000, "q01", "1.0", None, "k", t),   # case-sensitive
    ])
    got = [r.reason for r in obs.quarantine_observations(df).collect()]
    assert got == ["null_year", "bad_period", "bad_value", "bad_period"]


def test_current_observations_latest_landing_wins(spark):
    from datetime import datetime
    t1, t2 = datetime(2026, 7, 1), datetime(2026, 8, 1)
    df = _rows(spark, [
        ("S", 2000, "Q01", "1.0", None, "a", t1),
        ("S", 2000, "Q01", "5.0", None, "b", t2),
        ("S", 2000, "Q01", "3.0", None, "c", t2),   # same landing: the larger value wins
        ("S", 2000, "Q01", None, None, "d", t2),    # null below numbers
        ("S", None, "Q01", "9.0", None, "e", t2),   # null year dropped
    ])
    got = obs.current_observations(df).collect()
    assert len(got) == 1
    assert (got[0].value, got[0].source_key, got[0].n_versions) == (5.0, "b", 4)


def test_merge_equals_recompute(spark, sf01):
    rows = obs.read_observations(spark, sf01)
    first, second = rows.randomSplit([0.6, 0.4], seed=7)
    merged = obs.merge_observations(obs.current_observations(first), second)
    full = obs.current_observations(rows)
    assert merged.count() == full.count()
    assert merged.exceptAll(full).count() == 0


def test_current_independent_of_partitioning(spark, sf01):
    rows = obs.read_observations(spark, sf01)
    a = obs.current_observations(rows)
    b = obs.current_observations(rows.repartition(13, "landed_at"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_writes_both_tables(spark, sf01, scratch):
    rows = obs.read_observations(spark, sf01)
    good, bad = obs.split_observations(rows, f"{scratch}/checked")
    assert good.count() + bad.count() == rows.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_odd_tables_run(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert obs.run_series_coverage(spark, odd).count() >= 0
    current = obs.run_current_observations(spark, odd)
    assert current.count() == current.select("series_id", "year", "period").distinct().count()
