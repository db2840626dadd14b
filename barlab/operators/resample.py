"""Resampling minute bars into hourly and daily bars per series.

Buckets are wall-clock hours or calendar dates of ``bar_time``; the repeated
autumn hour forms one bucket. ``open`` is the open of the bucket's smallest
seq and ``close`` the close of its largest. All aggregates are partial, so
Spark combines them before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.functions.prices import BAR_PRICE
from barlab.functions.timecols import hour_start, hours_since_epoch
from barlab.operators.current import SERIES


def _ohlc(bucketed: DataFrame, bucket: str) -> DataFrame:
    return bucketed.groupBy(*SERIES, bucket).agg(
        F.min_by("open", "seq").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "seq").alias("close"),
        F.count(F.lit(1)).alias("bars"),
    )


def hourly_bars(current: DataFrame) -> DataFrame:
    """``feed, symbol, hour_time, seq, open, high, low, close, bars``; seq counts hours since 1970."""
    bucketed = current.withColumn("hour_time", hour_start(F.col("bar_time")))
    out = _ohlc(bucketed, "hour_time")
    return out.select(
        *SERIES, "hour_time", hours_since_epoch(F.col("hour_time")).alias("seq"), "open", "high", "low", "close", "bars"
    )


def daily_bars(current: DataFrame) -> DataFrame:
    """``feed, symbol, bar_date, open, high, low, close, bars, pips`` with pips = high - low."""
    bucketed = current.withColumn("bar_date", F.to_date("bar_time"))
    out = _ohlc(bucketed, "bar_date")
    return out.select(
        *SERIES, "bar_date", "open", "high", "low", "close", "bars",
        (F.col("high") - F.col("low")).cast(BAR_PRICE).alias("pips"),
    )


def hourly_as_bars(hourly: DataFrame) -> DataFrame:
    """Hourly bars in the shape backtests read: ``bar_time`` = hour_time."""
    return hourly.select(*SERIES, "seq", F.col("hour_time").alias("bar_time"), "open", "high", "low", "close")
