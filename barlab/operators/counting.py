"""Counting the bars of a series at or after a point in time, for many points at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.functions.timecols import hour_start
from barlab.operators.running import running_sum
from barlab.session import materialize


def count_at_or_after(
    points: DataFrame,
    bars: DataFrame,
    series: Sequence[str],
    point_time: str,
    bar_time: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = number of bars of the point's series with ``bar_time >= point_time``.

    Bars are counted per wall-clock hour. Each point is merged into its
    series' stream of hourly counts, so a running sum gives the bars in hours
    up to the point's hour with no as-of join; the point's own hour is counted
    exactly from its bars. Every step is keyed by series and hour, and no
    point is paired with more than one hour of bars. ``bar_time`` need not
    rise with seq.
    """
    series = list(series)
    hourly = bars.groupBy(*series, hour_start(F.col(bar_time)).alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    totals = hourly.groupBy(*series).agg(F.sum("_n").alias("_total"))
    # The drawn ids are written, since several branches join on them and a recomputed one could draw others.
    keyed = materialize(
        points.withColumn("_hour", hour_start(F.col(point_time))).withColumn("_pid", F.monotonically_increasing_id()), "points"
    )
    stream = hourly.select(*series, "_hour", "_n", F.lit(0).alias("_is_point"), F.lit(None).cast("bigint").alias("_pid"))
    stream = stream.unionByName(
        keyed.select(*series, "_hour", F.lit(0).cast("bigint").alias("_n"), F.lit(1).alias("_is_point"), "_pid")
    )
    stream = running_sum(stream, series, ["_hour", "_is_point", "_pid"], F.to_date("_hour"), "_n", "_upto")
    upto = stream.where(F.col("_is_point") == 1).select("_pid", "_upto")
    same_hour = keyed.join(
        bars.select(*series, F.col(bar_time).alias("_bt"), hour_start(F.col(bar_time)).alias("_hour")),
        [*series, "_hour"],
        "inner",
    ).where(F.col("_bt") >= F.col(point_time)).groupBy("_pid").agg(F.count(F.lit(1)).alias("_in_hour"))
    result = (
        keyed.join(upto, "_pid", "left")
        .join(same_hour, "_pid", "left")
        .join(totals, series, "left")
        .withColumn(
            out,
            (
                F.coalesce(F.col("_total"), F.lit(0))
                - F.coalesce(F.col("_upto"), F.lit(0))
                + F.coalesce(F.col("_in_hour"), F.lit(0))
            ).cast("bigint"),
        )
    )
    return result.drop("_hour", "_pid", "_upto", "_in_hour", "_total")
