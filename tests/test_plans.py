"""Shape of the physical plans: column pruning at the scan, no Python in
the series reports, map-side aggregation before the shuffle, and a
broadcast of the population records."""

import re

from lodestat.plans import ingest, reports, series_reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()   # let adaptive execution settle the plan
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def _explain(df) -> str:
    """The text DataFrame.explain("formatted") prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_best_year_plan(spark, sf01):
    df = series_reports.run_best_year(spark, sf01)
    text = _explain(df)
    assert _read_schemas(text) == ["series_id:string,year:int,value:string"]
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    physical = _plan(df)
    first_exchange = physical.rfind("Exchange")
    assert "HashAggregate" in physical[first_exchange:], "partial aggregation must run before the shuffle"


def test_series_slice_reads_only_its_columns(spark, sf01):
    text = _explain(series_reports.run_series_slice(spark, sf01))
    assert _read_schemas(text) == [
        "series_id:string,year:int,period:string,value:string,footnote_codes:string,"
        "source_key:string,landed_at:timestamp"]


def test_joined_series_broadcasts_population(spark, sf01):
    physical = _plan(reports.run_series_with_population_all(spark, sf01))
    assert "BroadcastHashJoin" in physical and "SortMergeJoin" not in physical


def test_call_outcomes_never_read_bodies(spark, sf01):
    text = _explain(ingest.run_api_call_outcomes(spark, sf01))
    schemas = _read_schemas(text)
    assert schemas and all("body" not in s for s in schemas)
