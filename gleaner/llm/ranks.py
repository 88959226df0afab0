"""Running totals over very large groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

ROWS_PER_BUCKET = 10_000


def seeded_order(seed: int, *columns: str) -> Column:
    """A pseudo-random order of rows that depends on the seed and the columns alone."""
    return F.xxhash64(F.lit(seed), *columns)


def source_key(column: str) -> Column:
    """The column's text as a key that is never null; keys sort by code point, nulls last."""
    value = F.col(column).cast("string")
    return F.when(value.isNull(), "1").otherwise(F.concat(F.lit("0"), value))


def bucket_count(rows: int, per_bucket: int = ROWS_PER_BUCKET) -> int:
    return max(1, -(-rows // per_bucket))


def hash_bucket(order: Column, buckets: int) -> Column:
    """Number of the equal slice of all 64-bit values that ``order`` falls in; slices rise with the order."""
    upper = F.shiftright(order, 32) + F.lit(1 << 31)
    return F.shiftright(upper * F.lit(buckets), 32)


def running_total(rows: DataFrame, group: list[str], bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows that come earlier in the same group.

    ``bucket`` must rise with ``order`` and be small enough to sort in one task. Only one total per bucket is
    ever compared across buckets. Group columns must not be null.
    """
    totals = rows.groupBy(*group, bucket).agg(F.sum(value).alias("_total"))
    earlier = F.sum("_total").over(W.partitionBy(*group).orderBy(bucket)) - F.col("_total")
    inside = F.sum(value).over(W.partitionBy(*group, bucket).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)) - value
    joined = rows.withColumn("_inside", inside).join(totals.select(*group, bucket, earlier.alias("_earlier")), [*group, bucket])
    return joined.withColumn(name, F.col("_earlier") + F.col("_inside")).drop("_earlier", "_inside")
