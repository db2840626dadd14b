"""Numbering and running totals that stay distributed when one group is huge.

A plain ``row_number()`` or running ``sum`` over ``Window.partitionBy(group)``
sorts a whole group in one task. Journals are keyed by strategy or series, and
one key can hold a large share of all trades, so both operators here work in
two levels:

1. rows are cut into chunks by a caller-given ``chunk`` column that never
   decreases along the order (an entry date, or ``entry_seq div n``);
2. each chunk is reduced to one row (count or sum), the chunk rows get their
   offsets with a window over chunks only, and
3. rows are numbered or summed inside their chunk and shifted by the offset.

Step 2 runs over one row per chunk; step 3 sorts one chunk per task group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` treating NULL keys as equal; keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _with_chunk(df: DataFrame, chunk: Column | str) -> tuple[DataFrame, str]:
    if isinstance(chunk, str):
        return df, chunk
    return df.withColumn("_chunk", chunk), "_chunk"


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column | str,
    out: str = "id",
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` in ``order``, without gaps.

    ``chunk`` must never decrease along ``order`` within a group.
    """
    group = list(group)
    df, ck = _with_chunk(df, chunk)
    counts = df.groupBy(*group, ck).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, ck, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*group, ck).orderBy(*order)
    numbered = _null_safe_join(df, offsets, [*group, ck])
    numbered = numbered.withColumn(out, (F.row_number().over(inside) + F.col("_off")).cast("bigint"))
    drop = ["_off"] + (["_chunk"] if ck == "_chunk" else [])
    return numbered.drop(*drop)


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column | str,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the group up to this one in ``order``.

    ``chunk`` must never decrease along ``order`` within a group. The order
    must be total within a group for the result to be deterministic.
    """
    group = list(group)
    df, ck = _with_chunk(df, chunk)
    totals = df.groupBy(*group, ck).agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*group).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, ck, F.sum("_t").over(before).alias("_off"))
    inside = Window.partitionBy(*group, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = _null_safe_join(df, offsets, [*group, ck])
    local = F.sum(value).over(inside)
    summed = summed.withColumn(out, F.when(F.col("_off").isNull(), local).otherwise(local + F.col("_off")))
    drop = ["_off"] + (["_chunk"] if ck == "_chunk" else [])
    return summed.drop(*drop)


def running_max(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column | str,
    value: str,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the group before (and, when
    ``include_current``, at) this one in ``order``; NULL when there are none.

    ``chunk`` must never decrease along ``order`` within a group.
    """
    group = list(group)
    df, ck = _with_chunk(df, chunk)
    tops = df.groupBy(*group, ck).agg(F.max(value).alias("_m"))
    before = Window.partitionBy(*group).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(*group, ck, F.max("_m").over(before).alias("_prior"))
    last = Window.currentRow if include_current else -1
    inside = Window.partitionBy(*group, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    joined = _null_safe_join(df, offsets, [*group, ck])
    joined = joined.withColumn(out, F.greatest(F.max(value).over(inside), F.col("_prior")))
    drop = ["_prior"] + (["_chunk"] if ck == "_chunk" else [])
    return joined.drop(*drop)
