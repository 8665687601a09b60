import pytest
from pyspark.sql import functions as F

from lodestat.plans import series_reports as sr
from lodestat.plans.observations import clean_observations
from tests.compare import assert_same_bag, duck

SQL_CASES = [
    (sr.run_yearly_totals, sr.YEARLY_TOTALS_SQL),
    (sr.run_best_year, sr.BEST_YEAR_SQL),
    (sr.run_distinct_periods, sr.DISTINCT_PERIODS_SQL),
    (sr.run_top_totals, sr.TOP_TOTALS_SQL),
    (sr.run_series_slice, sr.SERIES_SLICE_SQL),
    (sr.run_series_value_stats, sr.SERIES_VALUE_STATS_SQL),
    (sr.run_series_gaps, sr.SERIES_GAPS_SQL),
    (sr.run_series_growth, sr.SERIES_GROWTH_SQL),
    (sr.run_best_year_history, sr.BEST_YEAR_HISTORY_SQL),
    (sr.run_best_year_current, sr.BEST_YEAR_CURRENT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same_bag(job(spark, table_dir), duck(table_dir, sql))


def _fixture_rows(spark):
    rows = [
        ("PRS30006032", 2012, "Q01", "1.5"), ("PRS30006032", 2013, "Q01", "0.5"),
        ("PRS30006032", 2013, "Q02", "2.0"), ("PRS30006032", 2014, "Q01", "-0.25"),
        ("PRS30006032", 2014, "Q05", "4.0"), ("PRS30006032", 2018, "Q01", "1.0"),
        ("S_TIE", 2014, "Q01", "3.0"), ("S_TIE", 2013, "Q01", "1.0"), ("S_TIE", 2013, "Q02", "2.0"),
        ("S_NEG\t", 2013, "Q01", "-2.0"), ("S_NEG", 2014, "Q01", None),
        ("S_NOYEAR", None, "Q01", "9.0"), (" S_NOYEAR ", 2015, " Q01", "  1.0\t"),
        ("S_JUNK", 2016, "Q01", "NA"), ("S_JUNK", 2017, "Q01", "x1"),
    ]
    return spark.createDataFrame(
        [(s, y, p, v, None, "k", None) for s, y, p, v in rows],
        "series_id string, year int, period string, value string, footnote_codes string, "
        "source_key string, landed_at timestamp")


def test_best_year_edge_cases(spark):
    got = {r.series_id: (r.year, r.value) for r in sr.best_year(clean_observations(_fixture_rows(spark))).collect()}
    assert got["PRS30006032"] == (2014, 3.75)
    assert got["S_TIE"] == (2013, 3.0)          # tie goes to the earliest year
    assert got["S_NEG"] == (2013, -2.0)         # an all-null year ranks last
    assert got["S_NOYEAR"] == (2015, 1.0)       # null year dropped
    assert got["S_JUNK"][1] is None             # only missing values: null total


def test_best_year_independent_of_partitioning(spark):
    clean = clean_observations(_fixture_rows(spark))
    a = sorted(sr.best_year(clean).collect())
    b = sorted(sr.best_year(clean.repartition(7)).collect())
    assert a == b


def test_distinct_periods_fixture(spark):
    assert sr.distinct_periods(clean_observations(_fixture_rows(spark))).count() == 7 + 1


def test_approx_series_per_year_close_to_exact(spark, sf01):
    from lodestat.plans.observations import read_observations
    clean = clean_observations(read_observations(spark, sf01))
    exact = {r.year: r.n for r in clean.where("year is not null").groupBy("year")
             .agg(F.count_distinct("series_id").alias("n")).collect()}
    approx = {r.year: r.n_series for r in sr.run_approx_series_per_year(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for y, n in exact.items():
        tol = 1 if n <= 100 else 0.15 * n
        assert abs(approx[y] - n) <= tol


def test_approx_median_rank_within_bounds(spark):
    import math
    totals = spark.createDataFrame(
        [("a", y, float(v)) for y, v in zip(range(2000, 2011), [5, 1, 9, 3, 7, 2, 8, 4, 6, 10, 0])]
        + [("b", 2000, 1.0), ("c", 2000, None)],
        "series_id string, year int, total_value double")
    got = {r.series_id: (r.n_years, r.median_total) for r in sr.approx_total_median(totals).collect()}
    assert got["a"][0] == 11
    ordered = sorted([5, 1, 9, 3, 7, 2, 8, 4, 6, 10, 0])
    assert abs(ordered.index(got["a"][1]) + 1 - math.ceil(11 / 2)) <= 1
    assert got["b"] == (1, 1.0)
    assert "c" not in got


def test_series_gaps_fixture(spark):
    got = {(r.series_id, r.year): r.missing for r in sr.series_gaps(clean_observations(_fixture_rows(spark))).collect()}
    assert got[("PRS30006032", 2012)] == ["Q02", "Q03", "Q04"]
    assert got[("PRS30006032", 2015)] == ["Q01", "Q02", "Q03", "Q04"]   # a year without rows
    assert got[("PRS30006032", 2014)] == ["Q02", "Q03", "Q04"]          # Q05 is not a quarter


def test_report_csv_rerun_leaves_one_copy(spark, sf001, scratch):
    from lodestat.plans.observations import read_observations
    from lodestat.plans.reports import write_best_year_report
    clean = clean_observations(read_observations(spark, sf001))
    n_first = write_best_year_report(clean, f"{scratch}/report").count()
    again = write_best_year_report(clean, f"{scratch}/report")
    expected = sr.best_year(clean)
    assert again.count() == n_first == expected.count()
    assert again.columns == ["series_id", "year", "value"]
    assert again.exceptAll(expected).count() == 0


def test_repeated_history_run_adds_nothing(spark, sf001, scratch):
    from lodestat.plans.observations import read_observations
    changes = sr.best_year_history(clean_observations(read_observations(spark, sf001)))
    first = sr.append_history(changes, f"{scratch}/history").count()
    assert sr.append_history(changes, f"{scratch}/history").count() == first == changes.count()


def test_correlation_with_population(spark):
    from lodestat.plans.reports import series_population_correlation
    current = spark.createDataFrame(
        [("up", 2013, "Q01", 1.0), ("up", 2014, "Q01", 2.0), ("up", 2014, "Q02", -9.0), ("down", 2013, "Q01", 5.0),
         ("down", 2014, "Q01", 4.0), ("flat", 2013, "Q01", 7.0), ("flat", 2014, "Q01", 7.0), ("once", 2013, "Q01", 1.0),
         ("null", 2013, "Q01", None), ("alone", 1900, "Q01", 1.0)], "series_id string, year int, period string, value double")
    records = spark.createDataFrame([(2013, 100), (2013, 100), (2014, 110), (2015, None), (None, 5)], "year int, population long")
    got = {r.series_id: (r.n_pairs, r.correlation and round(r.correlation, 9))
           for r in series_population_correlation(current, records).collect()}
    assert got == {"up": (2, 1.0), "down": (2, -1.0), "flat": (2, None), "once": (1, None)}
