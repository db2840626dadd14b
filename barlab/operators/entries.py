"""Entry selection and take-profit / stop-loss barriers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.functions.prices import LOT_SIZE, TRADE_PRICE, stop_loss_price, take_profit_price
from barlab.functions.timecols import at_time_of_day
from barlab.operators.running import number_rows

SERIES = ("feed", "symbol")
# Entries are numbered in chunks of this many seq values (about 45 days of minute bars).
ENTRY_CHUNK = 1 << 16


def entry_chunk(seq: str = "entry_seq") -> Column:
    """Chunk of an entry for two-level numbering; never decreases with seq."""
    return (F.col(seq) - F.pmod(F.col(seq), F.lit(ENTRY_CHUNK))) / F.lit(ENTRY_CHUNK)


def select_entries(
    bars: DataFrame,
    hour: int | Column,
    minute: int | Column,
    series: Sequence[str] = SERIES,
    time_col: str = "bar_time",
    numbered: bool = True,
) -> DataFrame:
    """Every bar at ``hour:minute:00`` becomes an entry at its open.

    Columns: series, ``id`` (1, 2, ... per series in seq order, when
    ``numbered``), ``entry_seq``, ``entry_time``, ``open_price``. A day
    without that bar has no entry; the repeated autumn hour can give two.
    """
    series = list(series)
    entries = bars.where(at_time_of_day(F.col(time_col), hour, minute)).select(
        *series,
        F.col("seq").alias("entry_seq"),
        F.col(time_col).alias("entry_time"),
        F.col("open").cast(TRADE_PRICE).alias("open_price"),
    )
    if not numbered:
        return entries
    entries = number_rows(entries, series, ["entry_seq"], entry_chunk(), out="id")
    return entries.select(*series, "id", "entry_seq", "entry_time", "open_price")


def add_barriers(
    entries: DataFrame,
    side: Column,
    tp: Column,
    sl: Column,
    lot_size: Column,
) -> DataFrame:
    """Add ``tp_price, sl_price, type, lot_size`` from side and distances (as columns)."""
    return entries.withColumns(
        {
            "tp_price": take_profit_price(side, F.col("open_price"), tp),
            "sl_price": stop_loss_price(side, F.col("open_price"), sl),
            "type": side,
            "lot_size": lot_size.cast(LOT_SIZE),
        }
    )
