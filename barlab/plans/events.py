"""Hourly price bars from an event stream, one series per event type.

Events carry a timestamp ``ts``, a type and a numeric ``value``. Treating each
type as an instrument and each value as a traded price gives hourly bars that
the backtests run on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.functions.prices import BAR_PRICE
from barlab.functions.timecols import hour_start, hours_since_epoch

EVENT_FEED = "events"


def event_hourly_bars(events: DataFrame) -> DataFrame:
    """``feed, symbol, seq, bar_time, open, high, low, close, events`` per event type and hour.

    Only events with ``ts``, ``event_type`` and ``value`` present count;
    repeated events count as often as they occur. Open and close are the
    values of the first and last event by ``(ts, event_id)``.
    """
    usable = events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull() & F.col("value").isNotNull())
    price = F.col("value").cast(BAR_PRICE)
    order = F.struct("ts", "event_id")
    bucketed = usable.select(
        F.col("event_type").alias("symbol"), hour_start(F.col("ts")).alias("bar_time"), price.alias("p"), order.alias("o")
    )
    agg = bucketed.groupBy("symbol", "bar_time").agg(
        F.min_by("p", "o").alias("open"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.max_by("p", "o").alias("close"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.select(
        F.lit(EVENT_FEED).alias("feed"),
        "symbol",
        hours_since_epoch(F.col("bar_time")).alias("seq"),
        "bar_time",
        "open",
        "high",
        "low",
        "close",
        "events",
    )
