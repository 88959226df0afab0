"""Exact medians of groups of any size, without sorting a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # of the estimates around the median: ranks are off by one in this many at most


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Adds the other columns of ``right`` by ``keys``; null equals null."""
    named = right.withColumnsRenamed({k: f"group_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"group_{k}")) for k in keys])
    return left.join(named, same, how).drop(*[f"group_{k}" for k in keys])


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of the non-null values of each group: ``keys``, ``n_values``, ``median``.

    The middle value, or the mean of the middle two. Groups without values are left out; a null key is a group of
    its own.

    Mergeable estimates give each group a narrow range that is sure to hold the median. How many values lie below
    it is counted; only the few values inside the range are put in order, equal ones as one row.
    """
    values = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("value"))
    around = F.percentile_approx("value", [0.5 - 3 / ACCURACY, 0.5 + 3 / ACCURACY], ACCURACY)
    ranges = values.groupBy(*keys).agg(F.count("*").alias("n_values"), around.alias("around"))
    joined = join_groups(values, ranges, keys)
    below = F.col("value") < F.col("around")[0]
    # Everything below the range becomes one row, which comes first.
    inside = joined.where(F.col("value") <= F.col("around")[1]).groupBy(*keys, "n_values", F.when(~below, F.col("value")).alias("value")).agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    ranked = inside.withColumn("up_to", up_to)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("up_to") > rank) & (F.col("up_to") - F.col("n") <= rank), F.col("value")))

    middle = (at(F.expr("(n_values - 1) div 2")) + at(F.expr("n_values div 2"))) / 2
    return ranked.groupBy(*keys, "n_values").agg(middle.alias("median"))
