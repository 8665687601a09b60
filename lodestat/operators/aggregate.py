"""Aggregations shared by the reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Digits that cover published values: 17 before the point and 10 behind it.
EXACT = "decimal(27,10)"


def exact_parts(value: str) -> list[Column]:
    """Partial sums of a double column whose total does not depend on the order
    of rows: values summed as decimals, and as doubles for groups holding a
    value that decimals cannot, which are counted."""
    exact = F.col(value).try_cast(EXACT)
    inexact = F.col(value).isNotNull() & ~F.coalesce(exact.cast("double") == F.col(value), F.lit(False))
    return [F.sum(exact).alias("_exact"), F.sum(value).alias("_double"), F.count_if(inexact).alias("_inexact")]


def total_of_parts(merge: Callable[[str], Column]) -> Column:
    """The total of ``exact_parts``, each merged by ``merge``."""
    return F.when(merge("_inexact") > 0, merge("_double")).otherwise(merge("_exact").cast("double"))


def group_totals(df: DataFrame, keys: list[str], value: str, total: str = "total_value",
                 count: str = "n_rows") -> DataFrame:
    """Sum of ``value`` per ``keys`` (null when every value of the group is
    null; null keys form their own groups) and the group's row count."""
    parts = df.groupBy(*keys).agg(*exact_parts(value), F.count(F.lit(1)).alias(count))
    return parts.select(*keys, total_of_parts(F.col).alias(total), count)


def summary_stats(df: DataFrame, column: str, keys: list[str] | None = None, count: str | None = None) -> DataFrame:
    """Mean and sample standard deviation (divisor n - 1) of ``column``,
    over the whole table or per ``keys``, named mean_<column> and
    stddev_<column>.  One value gives a null deviation; no values give
    null for both."""
    aggs = [F.avg(column).alias(f"mean_{column}"), F.stddev_samp(column).alias(f"stddev_{column}")]
    if count:
        aggs.insert(0, F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
