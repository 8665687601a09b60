"""Population documents landed from the HTTP API.

``api_responses`` logs every response the API returned: retried failures,
rejected statuses and accepted bodies (some gzip-encoded, some truncated).
These jobs decode the accepted bodies, flatten valid documents into
population records and compute the population reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.functions.formatting import format_thousands
from lodestat.functions.payloads import body_reason, decode_body, is_accepted, response_content
from lodestat.functions.text import normalized_name, to_bigint_truncated, to_int_year, trim_ws
from lodestat.operators.aggregate import summary_stats
from lodestat.operators.clean import flatten_records
from lodestat.operators.groups import max_struct, min_struct
from lodestat.operators.relational import broadcastable
from lodestat.session import work_dir
from lodestat.sources.json_documents import read_json_documents
from lodestat.sources.store import ObjectStore, list_objects
from lodestat.sources.tables import path_exists, read_table, write_and_reload, write_table

# The population document the reports use, and the year range of the
# population statistics (both ends included).
MAIN_OBJECT_KEY = "population/population_data.json"
STATS_START_YEAR = 2013
STATS_END_YEAR = 2018

# Every field is read as text so that a year sent as a string or a number,
# and a population with or without a fraction, both parse; and by any key, so
# that padding or case of a key do not matter.
DOCUMENT_SCHEMA = "data array<map<string, string>>"

# Columns of a record: its keys ("Nation ID", "Year", ...) normalised.
RECORD_COLUMNS = ["nation_id", "nation", "year", "population", "slug_nation"]


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses with their decoded text and, for a body that is
    not a usable population document, the reason."""
    return (responses.where(F.col("status") == 200)
            .select("response_id", "object_key", F.col("requested_at").alias("called_at"),
                    decode_body("body", "content_encoding").alias("_doc"))
            .select("response_id", "object_key", "called_at",
                    F.col("_doc.text").alias("text"), F.col("_doc.reason").alias("reason")))


def valid_documents(responses: DataFrame) -> DataFrame:
    """Accepted responses whose body is a usable population document."""
    return accepted_responses(responses).where(F.col("reason").isNull()).drop("reason")


def quarantine_documents(responses: DataFrame) -> DataFrame:
    """Accepted responses whose body is not usable, with the reason:
    no_body, bad_encoding, bad_json or no_data."""
    return (accepted_responses(responses).where(F.col("reason").isNotNull())
            .select("response_id", "object_key", "called_at", "reason"))


def clean_records(records: DataFrame) -> DataFrame:
    """Clean the values of records: ids and names trimmed, year an integer,
    population truncated toward zero."""
    return records.withColumns({
        "nation_id": trim_ws("nation_id"),
        "nation": trim_ws("nation"),
        "year": to_int_year("year"),
        "population": to_bigint_truncated("population"),
        "slug_nation": trim_ws("slug_nation"),
    })


def document_records(documents: DataFrame, keep: list[str]) -> DataFrame:
    """One cleaned row per element of each document's ``data`` array, with
    the ``keep`` columns of its document.  Repeated records are kept."""

    def columns(fields: F.Column) -> F.Column:
        named = lambda name: F.filter(fields, lambda e: e["name"] == name)
        return F.struct(*(F.get(named(c), F.lit(0))["value"].alias(c) for c in RECORD_COLUMNS))

    # Keys are normalised once for each record, not for each column.
    fields = lambda record: F.transform(F.map_entries(record), lambda e: F.struct(normalized_name(e["key"]).alias("name"), e["value"].alias("value")))
    data = F.transform(F.from_json("text", DOCUMENT_SCHEMA).getField("data"), fields)
    named = documents.select(*keep, data.alias("data"))
    parsed = named.select(*keep, F.transform("data", columns).alias("data"))
    return clean_records(flatten_records(parsed, "data", keep))


def current_documents(responses: DataFrame, object_key: str | None = None) -> DataFrame:
    """The current document of each object key: the valid accepted response
    with the latest request time, the larger response_id breaking ties."""
    responses = responses.where(F.col("status") == 200)
    if object_key is not None:
        responses = responses.where(F.col("object_key") == object_key)
    # Bodies are judged where they are read; the search for the latest goes without them.
    usable = responses.select("object_key", "requested_at", "response_id", body_reason("body", "content_encoding").alias("reason")).where(
        "reason is null").drop("reason")
    latest = F.max(F.struct("requested_at", "response_id"))
    if object_key is not None:
        found = usable.agg(latest.alias("_latest")).select("_latest.response_id")
        return valid_documents(responses.where(F.col("response_id") == found.scalar()))
    winners = usable.groupBy("object_key").agg(latest.alias("_latest")).select("_latest.response_id")
    return valid_documents(responses.join(broadcastable(winners), "response_id", "left_semi"))


def population_records(responses: DataFrame, object_key: str = MAIN_OBJECT_KEY) -> DataFrame:
    """Clean records of the current document of ``object_key``."""
    return document_records(current_documents(responses, object_key), []).select(*RECORD_COLUMNS)


def population_history(responses: DataFrame) -> DataFrame:
    """Every record of every valid accepted document, with the response it
    came from."""
    return document_records(valid_documents(responses), ["response_id", "object_key", "called_at"]) \
        .select("response_id", "object_key", "called_at", "nation_id", "nation", "year", "population")


def population_revisions(history: DataFrame) -> DataFrame:
    """How each (object_key, nation_id, year) figure changed across
    documents: first and last population, documents and distinct values."""
    return history.groupBy("object_key", "nation_id", "year").agg(
        min_struct([F.col("called_at"), F.col("response_id"), F.col("population")],
                   [F.col("population")], name="_first"),
        max_struct([F.col("called_at"), F.col("response_id"), F.col("population")],
                   [F.col("population")], name="_last"),
        F.count_distinct("response_id").alias("n_documents"),
        F.count_distinct("population").alias("n_values"),
    ).select("object_key", "nation_id", "year",
             F.col("_first.population").alias("first_population"),
             F.col("_last.population").alias("last_population"),
             "n_documents", "n_values")


def in_year_range(records: DataFrame, start: int = STATS_START_YEAR, end: int = STATS_END_YEAR) -> DataFrame:
    """Records whose year lies in [start, end]; a null year is excluded."""
    return records.where(F.col("year").between(start, end))


def population_stats(records: DataFrame, start: int = STATS_START_YEAR, end: int = STATS_END_YEAR) -> DataFrame:
    """One row: mean and sample standard deviation of population over the
    records in the year range (each repeated year counts)."""
    return summary_stats(in_year_range(records, start, end), "population")


def format_population_stats(stats: DataFrame) -> DataFrame:
    """The statistics as display text with thousands separators."""
    return stats.select(format_thousands("mean_population").alias("mean_population"),
                        format_thousands("stddev_population").alias("stddev_population"))


def population_stats_by_nation(responses: DataFrame, start: int = STATS_START_YEAR,
                               end: int = STATS_END_YEAR) -> DataFrame:
    """Per landed object key and nation: count, mean and sample standard
    deviation of population over the current document's records in range."""
    records = document_records(current_documents(responses), ["object_key"])
    return summary_stats(in_year_range(records, start, end), "population", ["object_key", "nation_id"],
                         count="n_years")


def landed_contents(responses: DataFrame) -> DataFrame:
    """What landing the responses stores: per object key with an accepted
    response, the latest one (ties to the larger id) and its content, gunzipped
    when gzip-encoded.  Bodies are not validated.  One aggregation finds the
    winner and the accepted and rejected counts; only the winners' bodies leave
    the scan."""
    judged = responses.select("object_key", "requested_at", "response_id", is_accepted(responses).alias("accepted"))
    per_key = judged.groupBy("object_key").agg(
        F.max(F.when(F.col("accepted"), F.struct("requested_at", "response_id"))).alias("_win"),
        F.count_if("accepted").alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_rejected"))
    winners = per_key.where(F.col("n_accepted") > 0).select(
        "object_key", "_win.response_id", F.col("_win.requested_at").alias("called_at"), "n_accepted", "n_rejected")
    bodies = responses.select("response_id", "body", "content_encoding")
    return bodies.join(broadcastable(winners), "response_id").select(
        "object_key", "response_id", "called_at", response_content("body", "content_encoding").alias("content"), "n_accepted", "n_rejected")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def run_population_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records of the current main population document."""
    return population_records(_responses(spark, data_dir))


def run_population_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current population records of 2013 to 2018."""
    return in_year_range(population_records(_responses(spark, data_dir))) \
        .select("nation_id", "nation", "year", "population")


def run_population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of population, 2013 to 2018."""
    return population_stats(population_records(_responses(spark, data_dir)))


def run_population_stats_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population statistics as display text."""
    return format_population_stats(population_stats(population_records(_responses(spark, data_dir))))


def run_population_stats_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population statistics per landed key and nation."""
    return population_stats_by_nation(_responses(spark, data_dir))


def run_population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each nation-year figure changed across documents."""
    return population_revisions(population_history(_responses(spark, data_dir)))


def run_quarantine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unusable responses to a quarantine table and return it."""
    return write_and_reload(quarantine_documents(_responses(spark, data_dir)),
                            work_dir(spark, "quarantine_documents"))


def run_population_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append every valid document's records to a population history table
    and return the table.

    Without ``table`` it is a new one.  Responses whose records the table
    already holds are passed over, so a repeated run appends nothing.
    """
    table = table or work_dir(spark, "population_history")
    responses = _responses(spark, data_dir)
    if path_exists(spark, table):
        responses = responses.join(spark.read.parquet(table).select("response_id"), "response_id", "left_anti")
    return write_and_reload(population_history(responses), table, mode="append")


def scan_population_files(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Read landed population documents stored one per file, named
    ``<response_id>.json``: the cleaned records of the valid files, with the
    response id of the file name.  The names of all other files, and what is
    wrong with them, are written to the table ``report``."""
    files = read_json_documents(spark, path, DOCUMENT_SCHEMA)
    # A file without records is no population document, whatever else it holds.
    records = F.col("document.data").isNotNull() & F.forall("document.data", lambda r: r.isNotNull())
    docs = files.withColumn("reason", F.coalesce("reason", F.when(~F.coalesce(records, F.lit(False)), F.lit("no_data"))))
    # Spark's readers pass over empty files, so these come from a listing.
    listed = list_objects(spark.createDataFrame([("",)], "prefix string"), ObjectStore(path))
    empty = listed.where("size = 0").select(F.col("object_key").alias("file_name"), F.lit("no_body").alias("reason"))
    write_table(docs.where("reason is not null").select("file_name", "reason").unionByName(empty), report)
    response_id = F.regexp_extract("file_name", r"^([0-9]+)", 1).cast("bigint").alias("response_id")
    return document_records(docs.where("reason is null").select(response_id, "text"), ["response_id"]).select(
        "response_id", "nation_id", "nation", "year", "population")
