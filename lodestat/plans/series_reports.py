"""Reports over the published series.

* yearly totals - the sum of a series' values over all period codes of a year
* best year     - for each series the year with the largest total
* top totals    - the first rows of the totals in series order
* series slice  - the observations of one series in one period code
* statistics    - per-series mean, deviation and median of the yearly
  totals, and the number of series reporting each year

All of them aggregate with partial (map-side) aggregation first, so a series
holding a large share of the rows is reduced inside each task before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestat.operators.aggregate import EXACT, exact_parts, group_totals, summary_stats, total_of_parts
from lodestat.operators.groups import max_struct
from lodestat.plans.observations import (CURRENT_OBSERVATIONS_SQL, SQL_CLEAN_OBSERVATIONS, read_observations,
                                         clean_observations, current_observations)
from lodestat.session import work_dir
from lodestat.sources.tables import read_parquet_or_empty, write_and_reload

# Default parameters of the reports.
SLICE_SERIES_ID = "PRS30006032"
SLICE_PERIOD = "Q01"
TOP_TOTALS_LIMIT = 20000
SUSPECT_LIMIT = 10


def yearly_totals(clean: DataFrame) -> DataFrame:
    """Sum of the non-null values per (series_id, year) over all period
    codes; null when all are null.  A null year forms its own group.
    ``n_rows`` counts the group's rows, null values included."""
    return group_totals(clean, ["series_id", "year"], "value")


def best_year_from_totals(totals: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """One row per series (or other ``keys``): the year with the largest total; null totals
    rank below every number and ties go to the earliest year.

    Written as a max over (has_total, total, -year) so each task
    combines its rows before the shuffle, which a window would not.
    """
    best = totals.where(F.col("year").isNotNull()).groupBy(*keys).agg(
        max_struct([F.col("total_value").isNotNull(), F.col("total_value"), -F.col("year")],
                   [F.col("year"), F.col("total_value")], name="_best"))
    return best.select(*keys, F.col("_best.year").alias("year"),
                       F.col("_best.total_value").alias("value"))


def best_year(clean: DataFrame) -> DataFrame:
    """Best year per series over cleaned observations (null years dropped)."""
    return best_year_from_totals(yearly_totals(clean.where(F.col("year").isNotNull())))


def distinct_periods(clean: DataFrame) -> DataFrame:
    """Distinct (series_id, period) pairs; case is kept."""
    return clean.select("series_id", "period").distinct()


def top_totals(totals: DataFrame, n: int = TOP_TOTALS_LIMIT) -> DataFrame:
    """The first ``n`` yearly totals ordered by series_id, then total
    descending (nulls last), then year (nulls last), numbered from 1.

    The limit is the report's purpose: Spark keeps a bounded top-n per task
    and merges them, and only those n rows are numbered."""
    order = [F.col("series_id").asc(), F.col("total_value").desc_nulls_last(),
             F.col("year").asc_nulls_last()]
    first = totals.orderBy(*order).limit(n)
    numbered = first.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", "series_id", "year", "total_value")


def series_slice(clean: DataFrame, series_id: str = SLICE_SERIES_ID, period: str = SLICE_PERIOD) -> DataFrame:
    """Observations of one series in one period code, repeated rows kept."""
    return clean.where((F.col("series_id") == series_id) & (F.col("period") == period))


def series_value_stats(totals: DataFrame) -> DataFrame:
    """Per series: count, mean and sample standard deviation of the yearly
    totals with a known year and total."""
    known = totals.where(F.col("year").isNotNull() & F.col("total_value").isNotNull())
    stats = summary_stats(known.withColumnRenamed("total_value", "total"), "total", ["series_id"], count="n_years")
    return stats.select("series_id", "n_years", "mean_total", "stddev_total")


def approx_series_per_year(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct series per year (HyperLogLog++ sketch
    merged across tasks; exact for small counts)."""
    return clean.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.approx_count_distinct("series_id", rsd).alias("n_series"))


def approx_total_median(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of each series' yearly totals (rank error at most
    1/accuracy of the count)."""
    known = totals.where(F.col("year").isNotNull() & F.col("total_value").isNotNull())
    return known.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.percentile_approx("total_value", 0.5, accuracy).alias("median_total"))


QUARTERS = ["Q01", "Q02", "Q03", "Q04"]


def series_gaps(clean: DataFrame) -> DataFrame:
    """Quarters without any observation: for each series and each year from
    its first to its last year, the codes Q01-Q04 that no row carries
    (a year with no rows at all misses all four).  Only years with a gap
    are listed.  The per-year lists hold at most four codes, and the year
    span of a series is at most the calendar range of the data."""
    dated = clean.where(F.col("year").isNotNull())
    present = (dated.where(F.col("period").isin(*QUARTERS))
               .groupBy("series_id", "year").agg(F.collect_set("period").alias("_present")))
    spans = dated.groupBy("series_id").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    years = spans.select("series_id", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    quarters = F.array(*[F.lit(q) for q in QUARTERS])
    gaps = years.join(present, ["series_id", "year"], "left").select(
        "series_id", "year",
        F.array_sort(F.array_except(quarters, F.coalesce("_present", F.array().cast("array<string>"))))
        .alias("missing"))
    return gaps.where(F.size("missing") > 0).select(
        "series_id", "year", F.size("missing").cast("bigint").alias("n_missing"), "missing")


def series_growth(current: DataFrame) -> DataFrame:
    """Percent change of each current observation against the same period one
    year earlier.  A gap of a year gives a null, as does a prior value of 0."""
    order = Window.partitionBy("series_id", "period").orderBy("year")
    follows = F.lag("year").over(order) == F.col("year") - 1
    prior = current.select("series_id", "year", "period", "value",
                           F.when(follows, F.lag("value").over(order)).alias("prior_value"))
    return prior.withColumn("change_pct", F.try_divide(100 * (F.col("value") - F.col("prior_value")), F.col("prior_value")))


def with_median(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``df`` with the exact median of a decimal column per ``key``: the mean of
    the two middle values when their number is even."""
    whole = Window.partitionBy(key)
    place = 2 * F.row_number().over(whole.orderBy(value))
    middle = df.withColumn("_n", F.count("*").over(whole)).withColumn("_middle", F.when(place.between(F.col("_n"), F.col("_n") + 2), F.col(value)))
    half = F.lit(Decimal("0.5"))
    return middle.withColumn(name, (F.min("_middle").over(whole) + F.max("_middle").over(whole)) * half).drop("_n", "_middle")


def suspect_values(current: DataFrame, limit: int = SUSPECT_LIMIT) -> DataFrame:
    """Current observations that lie further from their series' median than
    ``limit`` times its spread, the median distance from that median.

    Differences are exact decimals, so values right at the limit are judged the same
    in every series.  A value that ``EXACT`` cannot hold is passed over.  A series
    has one current value for each year and period, so its rows are few.
    """
    values = current.withColumn("_value", F.col("value").try_cast(EXACT)).where("_value is not null")
    centred = with_median(values, "series_id", "_value", "_median").withColumn("_distance", F.abs(F.col("_value") - F.col("_median")))
    spread = with_median(centred, "series_id", "_distance", "_spread")
    return spread.where(F.col("_distance") > limit * F.col("_spread")).select(
        "series_id", "year", "period", "value", F.col("_median").cast("double").alias("median_value"), F.col("_spread").cast("double").alias("spread"))


def best_year_history(clean: DataFrame) -> DataFrame:
    """How each series' best year moved over monthly report runs.

    A run at the end of a month (UTC) sees every row landed until then.  A
    series gains a row in the first run that reports it and in each run whose
    best year differs from the run before.  Rows are reduced to one total per
    series, year and month first; a best year can only move in a month in
    which its series landed rows, so only those months are looked at.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    monthly = clean.where(F.col("year").isNotNull()).groupBy(
        "series_id", "year", F.trunc(day, "month").alias("month")).agg(*exact_parts("value"))
    by_month = Window.partitionBy("series_id", "year").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = monthly.select(
        "series_id", "year", F.col("month").alias("since"), F.lead("month").over(by_month).alias("until"),
        total_of_parts(lambda part: F.sum(part).over(so_far)).alias("total_value"))
    runs = monthly.select("series_id", "month").distinct()
    totals = runs.join(known, "series_id").where("since <= month and (until is null or month < until)")
    best = best_year_from_totals(totals, ["series_id", "month"])
    previous = F.lag("year").over(Window.partitionBy("series_id").orderBy("month"))
    return best.withColumn("previous_year", previous).where(
        "previous_year is null or previous_year != year").select("series_id", "month", "year", "value", "previous_year")


def append_history(changes: DataFrame, path: str) -> DataFrame:
    """Append the rows of ``changes`` that the history table at ``path`` does
    not hold yet, and return the table."""
    spark = changes.sparkSession
    known = read_parquet_or_empty(spark, path, changes.schema).select("series_id", "month")
    return write_and_reload(changes.join(known, ["series_id", "month"], "left_anti").select(*changes.columns), path, mode="append")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations(read_observations(spark, data_dir))


def run_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed value per series and year over all period codes."""
    return yearly_totals(_clean(spark, data_dir))


def run_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best year of every series over every landed row."""
    return best_year(_clean(spark, data_dir))


def run_best_year_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best year per series over the current (deduplicated) observations."""
    return best_year(current_observations(read_observations(spark, data_dir)))


def run_distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (series, period code) pairs."""
    return distinct_periods(_clean(spark, data_dir))


def run_top_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20,000 yearly totals in series order, largest first."""
    return top_totals(yearly_totals(_clean(spark, data_dir)))


def run_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters without an observation, per series and year of its span."""
    return series_gaps(_clean(spark, data_dir))


def run_series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every current observation against the year before."""
    return series_growth(current_observations(read_observations(spark, data_dir)))


def run_suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current observations that look like misprints to a table of
    their own, for review."""
    return write_and_reload(suspect_values(current_observations(read_observations(spark, data_dir))), work_dir(spark, "suspect_values"))


def run_best_year_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append to the lasting history of every series' best year over monthly
    runs.  Without ``table`` it is a new one."""
    return append_history(best_year_history(_clean(spark, data_dir)), table or work_dir(spark, "best_year_history"))


def run_series_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of series PRS30006032 in period Q01."""
    return series_slice(_clean(spark, data_dir))


def run_series_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each series' yearly totals."""
    return series_value_stats(yearly_totals(_clean(spark, data_dir)))


def run_approx_series_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct series per year."""
    return approx_series_per_year(_clean(spark, data_dir))


def run_approx_total_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each series' yearly totals."""
    return approx_total_median(yearly_totals(_clean(spark, data_dir)))


# What the reports return, stated in DuckDB SQL over the landed table.
# Totals are exact, so equal ones tie whatever the order of rows.
EXACT_SUM_SQL = "CAST(SUM(CAST(value AS DECIMAL(27,10))) AS DOUBLE)"

YEARLY_TOTALS_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS})
SELECT series_id, year, {EXACT_SUM_SQL} AS total_value, COUNT(*) AS n_rows
FROM clean GROUP BY series_id, year
"""

BEST_YEAR_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
totals AS (SELECT series_id, year, {EXACT_SUM_SQL} AS total FROM clean
           WHERE year IS NOT NULL GROUP BY series_id, year),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id
                 ORDER BY total DESC NULLS LAST, year ASC) AS rn FROM totals)
SELECT series_id, year, total AS value FROM ranked WHERE rn = 1
"""

DISTINCT_PERIODS_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS})
SELECT DISTINCT series_id, period FROM clean
"""

TOP_TOTALS_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
totals AS (SELECT series_id, year, {EXACT_SUM_SQL} AS total_value FROM clean GROUP BY series_id, year),
ranked AS (SELECT ROW_NUMBER() OVER (ORDER BY series_id ASC, total_value DESC NULLS LAST,
                                      year ASC NULLS LAST) AS rank, * FROM totals)
SELECT CAST(rank AS INTEGER) AS rank, series_id, year, total_value FROM ranked WHERE rank <= {TOP_TOTALS_LIMIT}
"""

SERIES_SLICE_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS})
SELECT * FROM clean WHERE series_id = '{SLICE_SERIES_ID}' AND period = '{SLICE_PERIOD}'
"""

SERIES_VALUE_STATS_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
totals AS (SELECT series_id, year, {EXACT_SUM_SQL} AS total FROM clean GROUP BY series_id, year)
SELECT series_id, COUNT(*) AS n_years, AVG(total) AS mean_total, STDDEV_SAMP(total) AS stddev_total
FROM totals WHERE year IS NOT NULL AND total IS NOT NULL GROUP BY series_id
"""

SERIES_GAPS_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
dated AS (SELECT * FROM clean WHERE year IS NOT NULL),
spans AS (SELECT series_id, MIN(year) AS lo, MAX(year) AS hi FROM dated GROUP BY series_id),
years AS (SELECT series_id, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM spans),
quarters AS (SELECT unnest(['Q01', 'Q02', 'Q03', 'Q04']) AS period),
missing AS (SELECT y.series_id, y.year, q.period FROM years y CROSS JOIN quarters q
            WHERE NOT EXISTS (SELECT 1 FROM dated d WHERE d.series_id = y.series_id
                              AND d.year = y.year AND d.period = q.period))
SELECT series_id, year, COUNT(*) AS n_missing, list_sort(list(period)) AS missing
FROM missing GROUP BY series_id, year
"""

SUSPECT_VALUES_SQL = f"""
WITH current AS (SELECT *, CAST(value AS DECIMAL(27,10)) AS exact FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE value IS NOT NULL),
ordered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY exact) AS i, COUNT(*) OVER (PARTITION BY series_id) AS n FROM current),
medians AS (SELECT series_id, SUM(exact) * (3 - COUNT(*)) AS twice FROM ordered WHERE 2 * i BETWEEN n AND n + 2 GROUP BY series_id),
distances AS (SELECT *, ABS(2 * exact - twice) AS far FROM current JOIN medians USING (series_id)),
far_ordered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY far) AS i, COUNT(*) OVER (PARTITION BY series_id) AS n FROM distances),
spreads AS (SELECT series_id, SUM(far) * (3 - COUNT(*)) AS four_spread FROM far_ordered WHERE 2 * i BETWEEN n AND n + 2 GROUP BY series_id)
SELECT series_id, year, period, value, CAST(twice AS DOUBLE) / 2 AS median_value, CAST(four_spread AS DOUBLE) / 4 AS spread
FROM distances JOIN spreads USING (series_id) WHERE 2 * far > {SUSPECT_LIMIT} * four_spread
"""

SERIES_GROWTH_SQL = f"""
WITH current AS ({CURRENT_OBSERVATIONS_SQL})
SELECT c.series_id, c.year, c.period, c.value, p.value AS prior_value,
       CASE WHEN p.value <> 0 THEN 100 * (c.value - p.value) / p.value END AS change_pct
FROM current c LEFT JOIN current p ON p.series_id = c.series_id AND p.period = c.period AND p.year = c.year - 1
"""

# Every month is reported in full here; only the changes are kept.
BEST_YEAR_HISTORY_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
landed AS (SELECT *, CAST(date_trunc('month', landed_at) AS DATE) AS landed_month FROM clean WHERE year IS NOT NULL),
months AS (SELECT DISTINCT landed_month AS month FROM landed),
sums AS (SELECT series_id, year, landed_month, SUM(CAST(value AS DECIMAL(27,10))) AS total FROM landed GROUP BY ALL),
totals AS (SELECT series_id, month, year, CAST(SUM(total) AS DOUBLE) AS total
           FROM months JOIN sums ON landed_month <= month GROUP BY ALL),
best AS (SELECT * FROM totals QUALIFY ROW_NUMBER() OVER (PARTITION BY series_id, month
                                                         ORDER BY total DESC NULLS LAST, year) = 1),
steps AS (SELECT *, LAG(year) OVER (PARTITION BY series_id ORDER BY month) AS previous_year FROM best)
SELECT series_id, month, year, total AS value, previous_year FROM steps WHERE previous_year IS DISTINCT FROM year
"""

BEST_YEAR_CURRENT_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
current AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id, year, period
                                         ORDER BY landed_at DESC, value DESC NULLS LAST) AS rn
            FROM clean WHERE year IS NOT NULL),
totals AS (SELECT series_id, year, {EXACT_SUM_SQL} AS total FROM current WHERE rn = 1 GROUP BY series_id, year),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id
                 ORDER BY total DESC NULLS LAST, year ASC) AS rn FROM totals)
SELECT series_id, year, total AS value FROM ranked WHERE rn = 1
"""
