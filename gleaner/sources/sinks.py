"""Writing result tables: overwrite, append, and replace the rows of listed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fill_nulls(df: DataFrame) -> DataFrame:
    """The save fallback: null text becomes '' and a null ``school_id`` becomes 0."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif f.name == "school_id":
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                null_fill: bool = False, partition_by=None) -> None:
    """Write a table; ``mode`` 'overwrite' replaces it, 'append' adds rows without deduplication."""
    out = fill_nulls(df) if null_fill else df
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add rows to a table, creating it when it does not exist yet."""
    write_table(df, path, fmt, mode="append")


def replace_by_key(old: DataFrame, new: DataFrame, keys, drop_keys: DataFrame | None = None) -> DataFrame:
    """Delete the rows whose key is listed (by default: the keys present in ``new``), then add ``new``.

    The result is a new DataFrame; write it to a new path or overwrite
    partitions, never over the table it was read from in the same job.
    """
    listed = (drop_keys if drop_keys is not None else new).select(*keys).distinct()
    kept = old.join(listed, list(keys), "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)
