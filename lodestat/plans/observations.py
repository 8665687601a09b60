"""Curation of landed series rows.

The landed ``observations`` table holds the rows of the mirrored
tab-separated series files exactly as they were read: padded identifiers,
numbers as text, repeated rows and restated values from later landings.
These jobs clean the rows, set aside unusable ones, keep one current value
per (series, year, period) and describe how the data changed over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lodestat.functions.text import (DECIMAL_PATTERN, WHITESPACE, is_missing_marker,
                                     parse_decimal, to_int_year, trim_ws)
from lodestat.operators.clean import normalize_headers
from lodestat.operators.groups import max_struct, min_struct
from lodestat.operators.snapshots import SnapshotTable
from lodestat.session import table_path, work_dir
from lodestat.sources.tables import read_parquet_or_empty, read_table, small_tasks, write_and_reload

OBSERVATION_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes",
                       "source_key", "landed_at"]
OBSERVATION_KEY = ["series_id", "year", "period"]
QUARANTINE_COLUMNS = ["series_id", "year", "period", "raw_value", "source_key", "landed_at", "reason"]

# Period codes a usable row may carry: quarters Q01-Q04, the annual average
# Q05, months M01-M12, the annual average M13 and the annual code A01.
PERIOD_PATTERN = r"^(Q0[1-5]|M0[1-9]|M1[0-3]|A01)$"

# SQL fragments for DuckDB, used by the SQL statements that state what the
# observation jobs return.
_DECIMAL_RE2 = DECIMAL_PATTERN.strip("^$")
SQL_CLEAN_OBSERVATIONS = f"""
SELECT trim(series_id, '{WHITESPACE}') AS series_id,
       CAST(year AS INTEGER) AS year,
       trim(period, '{WHITESPACE}') AS period,
       CASE WHEN regexp_full_match(trim(value, '{WHITESPACE}'), '{_DECIMAL_RE2}')
            THEN TRY_CAST(trim(value, '{WHITESPACE}') AS DOUBLE) END AS value,
       trim(footnote_codes, '{WHITESPACE}') AS footnote_codes,
       source_key, landed_at
FROM observations
"""


def _value_column(df: DataFrame) -> F.Column:
    field = df.schema["value"].dataType
    if isinstance(field, NumericType):
        v = F.col("value").cast("double")
        return F.when(~F.isnan(v), v)
    return parse_decimal("value")


def _year_column(df: DataFrame) -> F.Column:
    if isinstance(df.schema["year"].dataType, StringType):
        return to_int_year("year")
    return F.col("year").cast("int")


def clean_observations(raw: DataFrame, extra_columns: list[F.Column] | tuple = ()) -> DataFrame:
    """One cleaned row per landed row.

    Column names are normalised (raising on a collision); series_id, period
    and footnote_codes lose surrounding white space; value is parsed from
    its text (empty, NA, '-' and junk become null, never NaN).  year,
    source_key and landed_at pass through.  Cleaning a cleaned table changes
    nothing.  ``extra_columns`` are computed from the landed columns and
    appended.
    """
    df = normalize_headers(raw)
    extra = [c for c in ("source_key", "landed_at") if c in df.columns]
    return df.select(
        trim_ws("series_id").alias("series_id"),
        _year_column(df).alias("year"),
        trim_ws("period").alias("period"),
        _value_column(df).alias("value"),
        trim_ws("footnote_codes").alias("footnote_codes"),
        *extra,
        *extra_columns,
    )


def validate_observations(raw: DataFrame) -> DataFrame:
    """Cleaned rows with the first reason each row cannot be used, or a null
    ``reason`` when it can: 'null_year', 'bad_period' (not Q01-Q05, M01-M13
    or A01, case-sensitive) or 'bad_value' (text that is neither a number
    nor a missing-value marker).  ``raw_value`` keeps the landed text."""
    df = normalize_headers(raw)
    clean = clean_observations(df, [F.col("value").cast("string").alias("raw_value")])
    bad_value = (F.col("raw_value").isNotNull() & F.col("value").isNull()
                 & ~is_missing_marker("raw_value"))
    reason = (F.when(F.col("year").isNull(), F.lit("null_year"))
               .when(~F.coalesce(F.col("period").rlike(PERIOD_PATTERN), F.lit(False)), F.lit("bad_period"))
               .when(bad_value, F.lit("bad_value")))
    return clean.withColumn("reason", reason)


def quarantine_observations(raw: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the first reason that applies."""
    return validate_observations(raw).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def split_observations(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate every row once and write it either to the curated table
    (``<out_dir>/table=curated``) or to the quarantine table
    (``<out_dir>/table=quarantine``) in a single write job, replacing both.
    Returns the two tables as written."""
    checked = validate_observations(raw).withColumn(
        "table", F.when(F.col("reason").isNull(), F.lit("curated")).otherwise(F.lit("quarantine")))
    (checked.sortWithinPartitions("table", "series_id", "year")
     .write.mode("errorifexists").partitionBy("table").parquet(out_dir))
    spark = raw.sparkSession
    schema = checked.drop("table").schema
    good = read_parquet_or_empty(spark, f"{out_dir}/table=curated", schema).select(*OBSERVATION_COLUMNS)
    bad = read_parquet_or_empty(spark, f"{out_dir}/table=quarantine", schema).select(*QUARANTINE_COLUMNS)
    return good, bad


def _current_parts(clean: DataFrame) -> DataFrame:
    """Per-key partial state of the current-value table: the winning row and
    the number of rows seen.  Associative, so partial states of disjoint
    batches merge with the same aggregation."""
    # Struct order is the winner order: latest landing, then the larger
    # value (null below numbers); footnote and source only break exact ties.
    return clean.where(F.col("year").isNotNull()).groupBy(*OBSERVATION_KEY).agg(
        F.max(F.struct("landed_at", "value", "footnote_codes", "source_key")).alias("_win"),
        F.count(F.lit(1)).alias("n_versions"))


def _current_from_parts(parts: DataFrame) -> DataFrame:
    return parts.select(*OBSERVATION_KEY, "_win.value", "_win.footnote_codes",
                        "_win.source_key", "_win.landed_at", "n_versions")


def current_observations(raw: DataFrame) -> DataFrame:
    """One current row per (series_id, year, period): the row of the latest
    landing wins, the larger value breaking a tie (null below numbers);
    ``n_versions`` counts the key's landed rows.  Rows with a null year are
    dropped."""
    return _current_from_parts(_current_parts(clean_observations(raw)))


def merge_current(current: DataFrame, newer: DataFrame) -> DataFrame:
    """One current-value table from those of two separate sets of rows."""
    both = current.unionByName(newer).select(
        *OBSERVATION_KEY, F.struct("landed_at", "value", "footnote_codes", "source_key").alias("_win"), "n_versions")
    return _current_from_parts(both.groupBy(*OBSERVATION_KEY).agg(
        F.max("_win").alias("_win"), F.sum("n_versions").alias("n_versions")))


def merge_observations(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Apply a batch of landed rows to a current-value table.  The result
    equals current_observations over all rows seen so far."""
    return merge_current(current, current_observations(new_rows))


def observation_versions(raw: DataFrame) -> DataFrame:
    """The dated history of every observation: from each landing that changed its
    value until the next one that did (null for the value in force).  Of a
    landing's rows for a key the largest value counts, as in
    current_observations.  Landings are reduced to one row each before the shuffle
    to their key."""
    landed = clean_observations(raw).where(F.col("year").isNotNull()).groupBy(*OBSERVATION_KEY, "landed_at").agg(F.max("value").alias("value"))
    by_time = Window.partitionBy(*OBSERVATION_KEY).orderBy("landed_at")
    changes = landed.withColumn("_before", F.lag(F.struct("value")).over(by_time)).where(
        F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value")))
    return changes.select(*OBSERVATION_KEY, "value", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"))


def observation_revisions(raw: DataFrame) -> DataFrame:
    """Observations whose value changed between landings: per key with at
    least two distinct non-null values, the first and last published value
    and the landing times."""
    clean = clean_observations(raw).where(F.col("year").isNotNull() & F.col("value").isNotNull())
    agg = clean.groupBy(*OBSERVATION_KEY).agg(
        min_struct([F.col("landed_at"), F.col("value")], [F.col("value")], name="_first"),
        max_struct([F.col("landed_at"), F.col("value")], [F.col("value")], name="_last"),
        F.count_distinct("value").alias("n_values"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    return agg.where(F.col("n_values") >= 2).select(
        *OBSERVATION_KEY, F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("last_value"), "n_values", "first_landed_at", "last_landed_at")


def source_landings(raw: DataFrame) -> DataFrame:
    """What each landed file version (source_key, landed_at) contributed."""
    clean = clean_observations(raw)
    per_landing = clean.groupBy("source_key", "landed_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("series_id").alias("n_series"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"))
    # One row per file version: tiny next to the observations, so the
    # window over source_key is cheap.
    latest = F.max("landed_at").over(Window.partitionBy("source_key"))
    return per_landing.withColumn("is_latest", F.col("landed_at") == latest)


def series_coverage(raw: DataFrame) -> DataFrame:
    """Span and completeness of each series."""
    clean = clean_observations(raw).where(F.col("year").isNotNull())
    keys = clean.groupBy("series_id").agg(
        F.min(F.struct("year", "period")).alias("_begin"),
        F.max(F.struct("year", "period")).alias("_end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count_distinct("year", "period").alias("n_keys"))
    return keys.select(
        "series_id", F.col("_begin.year").alias("begin_year"), F.col("_begin.period").alias("begin_period"),
        F.col("_end.year").alias("end_year"), F.col("_end.period").alias("end_period"),
        "n_keys", "n_rows", "n_missing")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    small_tasks(spark, table_path(data_dir, "observations"))
    return read_table(spark, data_dir, "observations", OBSERVATION_COLUMNS)


def run_clean_observations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Clean the landed rows and write the curated observation table.

    Without ``table`` it goes to a work folder.  A ``table`` that exists gets
    a new version, which readers see once it is complete.
    """
    clean = clean_observations(read_observations(spark, data_dir))
    curated = SnapshotTable(spark, table or work_dir(spark, "curated_observations"), ["series_id", "year", "period"], clean.schema)
    curated.replace(clean.sortWithinPartitions("series_id", "year"), curated.next_version())
    return curated.read()


def run_quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed rows into the curated and quarantine tables and return
    the quarantined rows."""
    _, bad = split_observations(read_observations(spark, data_dir), work_dir(spark, "observation_checks"))
    return bad


def run_current_observations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the current value of every observation into the curated table.

    Without ``table`` that is a new one.  Only buckets with changed values are
    written, and a repeated run writes nothing.
    """
    current = current_observations(read_observations(spark, data_dir))
    return SnapshotTable(spark, table or work_dir(spark, "current_observations"), OBSERVATION_KEY, current.schema).refresh(current)


def run_observation_versions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the history of every observation into the lasting history table.

    Without ``table`` that is a new one.  Only observations whose history changed
    are written, and a repeated run writes nothing.
    """
    versions = observation_versions(read_observations(spark, data_dir))
    return SnapshotTable(spark, table or work_dir(spark, "observation_versions"), OBSERVATION_KEY, versions.schema).refresh(versions)


def run_observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose value changed between landings."""
    return observation_revisions(read_observations(spark, data_dir))


def run_source_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed file version contributed."""
    return source_landings(read_observations(spark, data_dir))


def run_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year and period of each series, and its counts."""
    return series_coverage(read_observations(spark, data_dir))


# What the curation jobs return, stated in DuckDB SQL over the landed table.
CLEAN_OBSERVATIONS_SQL = SQL_CLEAN_OBSERVATIONS

QUARANTINE_OBSERVATIONS_SQL = f"""
WITH c AS (SELECT *, value AS raw_value,
                  trim(value, '{WHITESPACE}') AS t,
                  trim(period, '{WHITESPACE}') AS p FROM observations),
r AS (SELECT trim(series_id, '{WHITESPACE}') AS series_id, year, p AS period, raw_value, source_key, landed_at,
             CASE WHEN year IS NULL THEN 'null_year'
                  WHEN p IS NULL OR NOT regexp_full_match(p, 'Q0[1-5]|M0[1-9]|M1[0-3]|A01') THEN 'bad_period'
                  WHEN raw_value IS NOT NULL AND NOT regexp_full_match(t, '{_DECIMAL_RE2}')
                       AND t NOT IN ('', 'NA', '-') THEN 'bad_value' END AS reason
      FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CURRENT_OBSERVATIONS_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
ranked AS (SELECT *, COUNT(*) OVER (PARTITION BY series_id, year, period) AS n_versions,
                  ROW_NUMBER() OVER (PARTITION BY series_id, year, period
                                     ORDER BY landed_at DESC, value DESC NULLS LAST,
                                              footnote_codes DESC NULLS LAST, source_key DESC) AS rn
           FROM clean WHERE year IS NOT NULL)
SELECT series_id, year, period, value, footnote_codes, source_key, landed_at, n_versions
FROM ranked WHERE rn = 1
"""

OBSERVATION_VERSIONS_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
landed AS (SELECT series_id, year, period, landed_at, MAX(value) AS value FROM clean WHERE year IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, LAG(value) OVER w AS before, ROW_NUMBER() OVER w AS n FROM landed
          WINDOW w AS (PARTITION BY series_id, year, period ORDER BY landed_at)),
changes AS (SELECT * FROM steps WHERE n = 1 OR value IS DISTINCT FROM before)
SELECT series_id, year, period, value, landed_at AS valid_from,
       LEAD(landed_at) OVER (PARTITION BY series_id, year, period ORDER BY landed_at) AS valid_to
FROM changes
"""

OBSERVATION_REVISIONS_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
k AS (SELECT * FROM clean WHERE year IS NOT NULL AND value IS NOT NULL)
SELECT series_id, year, period,
       arg_min(value, (landed_at, value)) AS first_value,
       arg_max(value, (landed_at, value)) AS last_value,
       COUNT(DISTINCT value) AS n_values,
       MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
FROM k GROUP BY series_id, year, period HAVING COUNT(DISTINCT value) >= 2
"""

SOURCE_LANDINGS_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
g AS (SELECT source_key, landed_at, COUNT(*) AS n_rows, COUNT(DISTINCT series_id) AS n_series,
             COUNT(*) FILTER (WHERE value IS NULL) AS n_missing, MIN(year) AS min_year, MAX(year) AS max_year
      FROM clean GROUP BY source_key, landed_at)
SELECT *, landed_at = MAX(landed_at) OVER (PARTITION BY source_key) AS is_latest FROM g
"""

SERIES_COVERAGE_SQL = f"""
WITH clean AS ({SQL_CLEAN_OBSERVATIONS}),
k AS (SELECT * FROM clean WHERE year IS NOT NULL),
s AS (SELECT series_id, MIN(year) AS begin_year, MAX(year) AS end_year, COUNT(*) AS n_rows,
             COUNT(*) FILTER (WHERE value IS NULL) AS n_missing,
             COUNT(DISTINCT (year, period)) AS n_keys FROM k GROUP BY series_id)
SELECT s.series_id, s.begin_year,
       (SELECT MIN(period) FROM k WHERE k.series_id = s.series_id AND k.year = s.begin_year) AS begin_period,
       s.end_year,
       (SELECT MAX(period) FROM k WHERE k.series_id = s.series_id AND k.year = s.end_year) AS end_period,
       s.n_keys, s.n_rows, s.n_missing
FROM s
"""
