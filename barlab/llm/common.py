"""Pieces that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: White space between words: the space and the control characters 9 to 13.
GAP = r"[\x20\x09-\x0D]+"
#: A word: anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(key: str, n: int) -> Column:
    """crc32 of an id's text modulo ``n``, for reproducible held-out splits; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % n, F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def stream_offsets(rows: DataFrame, group: str, size: str, order: list[str], buckets: int = 1024) -> DataFrame:
    """Adds ``_offset``: the sum of ``size`` over the rows before this one in its group.

    Rows of a group follow ``order``, whose first column is a hash. Sums run in
    two levels, over hash buckets and inside each bucket, so a group that holds
    a third of all rows is still spread over many tasks.
    """
    bucket = F.floor((F.col(order[0]).cast("double") / 2.0**64 + 0.5) * buckets)
    rows = rows.withColumn("_bucket", bucket)
    bases = (
        rows.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).agg(F.sum(size).alias("_sum"))
        .withColumn("_base", F.coalesce(F.sum("_sum").over(
            Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_sum")
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(bases, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_of")))
        .withColumn("_offset", F.col("_base") + F.col("_inside"))
        .drop("_group", "_of", "_base", "_inside", "_bucket")
    )
