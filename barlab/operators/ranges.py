"""Extremes of price over ranges of bars, from the block summaries of the first-touch search.

A range is ``(series, start time, last seq)`` and covers the bars of the series at
or after the time, up to the seq. A range of months holds many thousand bars, so
the highest high and lowest low come from the summaries: blocks that lie inside a
range count as a whole, and only blocks at its edges are opened. Each level adds
one row of totals and a few edge blocks per range, whatever the range's length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.operators.touch import DEFAULT_FANOUT, SALTS
from barlab.session import materialize


def range_extremes(
    ranges: DataFrame,
    summaries: list[DataFrame],
    series: Sequence[str],
    start: str,
    last: str,
    fanout: int = DEFAULT_FANOUT,
) -> DataFrame:
    """``bars, highest, lowest`` of every distinct range ``series, start, last`` that holds a bar.

    ``summaries`` come from ``block_summaries`` with the same ``fanout``. Times need
    not rise with seq: a block counts as a whole only if its earliest time and its
    last seq are in the range.
    """
    key = [*series, start, last]
    wanted = ranges.select(*key).distinct().withColumn("_salt", F.pmod(F.hash(*key), F.lit(SALTS)))
    blocks = summaries[-1].withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).withColumnRenamed("block", "_child")
    met, parts = wanted.join(blocks, [*series, "_salt"]), []
    for level in range(len(summaries) - 1, -1, -1):
        width = fanout**level
        met = met.where((F.col("max_t") >= F.col(start)) & (F.col("_child") * width <= F.col(last)))
        inside = (F.col("min_t") >= F.col(start)) & ((F.col("_child") + 1) * width - 1 <= F.col(last))
        # One pass gives the totals of the inner blocks, under a null edge, and the blocks to open.
        part = met.groupBy(*key, F.when(~inside, F.col("_child")).alias("_edge")).agg(
            F.sum("n").alias("bars"), F.max("hi").alias("highest"), F.min("lo").alias("lowest"))
        part = materialize(part, "range-parts") if level else part
        parts.append(part.where(F.col("_edge").isNull()).drop("_edge"))
        if level:
            children = summaries[level - 1].withColumnRenamed("block", "_child").withColumnRenamed("parent", "_edge")
            met = part.where(F.col("_edge").isNotNull()).select(*key, "_edge").join(children, [*series, "_edge"])
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.groupBy(*key).agg(F.sum("bars").alias("bars"), F.max("highest").alias("highest"), F.min("lowest").alias("lowest"))
