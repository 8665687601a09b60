"""The report run: series joined with population, the best-year report as
CSV, and the whole daily set of reports written to a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestat.operators.relational import broadcastable, enrich
from lodestat.plans import population as pop
from lodestat.plans import series_reports as sr
from lodestat.plans.observations import clean_observations, current_observations, observation_versions, read_observations
from lodestat.session import work_dir
from lodestat.sources.delimited import read_csv_report, write_csv_report
from lodestat.sources.tables import read_table, write_and_reload

JOINED_COLUMNS = ["series_id", "year", "period", "value", "population"]
BEST_YEAR_SCHEMA = "series_id STRING, year INT, value DOUBLE"


def series_with_population(clean: DataFrame, records: DataFrame,
                           series_id: str | None = sr.SLICE_SERIES_ID,
                           period: str = sr.SLICE_PERIOD) -> DataFrame:
    """Observations of one series (every series when ``series_id`` is None)
    in one period code, inner-joined with every population record of the
    same year."""
    left = clean.where(F.col("period") == period)
    if series_id is not None:
        left = left.where(F.col("series_id") == series_id)
    left = left.where(F.col("year").isNotNull()).select("series_id", "year", "period", "value")
    right = records.where(F.col("year").isNotNull()).select("year", "population")
    return enrich(left, right, on="year").select(*JOINED_COLUMNS)


def series_population_correlation(current: DataFrame, records: DataFrame, period: str = sr.SLICE_PERIOD) -> DataFrame:
    """Per series, the Pearson correlation of its values in one period code
    with the distinct population figures of the same years, and the number of
    pairs.  Null when either side is constant."""
    pairs = series_with_population(current.where("value is not null"),
                                   records.where("population is not null").select("year", "population").distinct(),
                                   None, period)
    x, y = F.col("value"), F.col("population").cast("double")
    stats = pairs.groupBy("series_id").agg(
        F.count("*").alias("n_pairs"), F.covar_pop(x, y).alias("_both"),
        F.stddev_pop(x).alias("_x"), F.stddev_pop(y).alias("_y"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_varies"))
    r = F.try_divide("_both", F.col("_x") * F.col("_y"))
    # Rounding can lead just past the ends.
    return stats.select("series_id", "n_pairs", F.when(
        F.col("_varies") & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def report_replay(observations: DataFrame, responses: DataFrame, series_id: str = sr.SLICE_SERIES_ID,
                  period: str = sr.SLICE_PERIOD) -> DataFrame:
    """What the joined series report said when each population document landed
    (``value``, the observation as it stood then), beside today's value."""
    history = observation_versions(observations).where((F.col("series_id") == series_id) & (F.col("period") == period)).select(
        "year", "value", "valid_from", "valid_to", F.last("value").over(
            Window.partitionBy("year").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("value_now"))
    documents = pop.valid_documents(responses.where(F.col("object_key") == pop.MAIN_OBJECT_KEY))
    records = pop.document_records(documents, ["response_id", "called_at"]).select("response_id", "called_at", "year", "population").distinct()
    known = records.join(broadcastable(history), "year").where("valid_from <= called_at and (valid_to is null or called_at < valid_to)")
    return known.select("response_id", "called_at", "year", "value", "population", "value_now")


def write_best_year_report(clean: DataFrame, path: str) -> DataFrame:
    """Write the best-year report as CSV with a header, in place of the one at
    ``path``, and return the rows read back."""
    write_csv_report(sr.best_year(clean), path)
    return read_csv_report(clean.sparkSession, path, BEST_YEAR_SCHEMA)


def daily_reports(observations: DataFrame, responses: DataFrame, out_dir: str) -> DataFrame:
    """The whole report run.  Cleans both inputs once (written to the run
    folder, so each report re-reads them instead of recomputing), writes the
    population statistics, the best year per series and the joined series
    report, and returns one row per report with its row count."""
    spark = observations.sparkSession
    clean = write_and_reload(clean_observations(observations), f"{out_dir}/clean/observations",
                             sort_by=["series_id", "year"])
    records = write_and_reload(pop.population_records(responses), f"{out_dir}/clean/population")
    reports = {
        "population_stats": pop.population_stats(records),
        "best_year": sr.best_year(clean),
        "series_with_population": series_with_population(clean, records),
    }
    rows = None
    for name, df in reports.items():
        path = write_csv_report(df, f"{out_dir}/reports/{name}")
        counted = spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows")
        rows = counted if rows is None else rows.unionByName(counted)
    return rows


def run_series_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each series' first quarters follow population."""
    return series_population_correlation(current_observations(read_observations(spark, data_dir)),
                                         pop.population_records(read_table(spark, data_dir, "api_responses")))


def run_series_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series PRS30006032 in Q01 joined with population by year."""
    clean = clean_observations(read_observations(spark, data_dir))
    records = pop.population_records(read_table(spark, data_dir, "api_responses"))
    return series_with_population(clean, records)


def run_series_with_population_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' Q01 observations joined with population by year."""
    clean = clean_observations(read_observations(spark, data_dir))
    records = pop.population_records(read_table(spark, data_dir, "api_responses"))
    return series_with_population(clean, records, series_id=None)


def run_report_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined series report as it was after each population document."""
    return report_replay(read_observations(spark, data_dir), read_table(spark, data_dir, "api_responses"))


def run_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best-year report as CSV and read it back."""
    clean = clean_observations(read_observations(spark, data_dir))
    return write_best_year_report(clean, work_dir(spark, "best_year_csv"))


def run_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report run; one row per written report."""
    return daily_reports(read_observations(spark, data_dir), read_table(spark, data_dir, "api_responses"),
                         work_dir(spark, "daily_reports"))
