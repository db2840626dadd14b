"""Current bars: the latest delivered version of every bar.

Vendors deliver a bar more than once: identical repeats, and revisions with a
later ``ingested_at``. The current bar of a ``(feed, symbol, seq)`` is the
version with the latest ``ingested_at``; rows equal in those four columns are
copies, so the choice is deterministic.

Versions are dealt out by key and sorted there. Few bars have a second
version, so aggregating before the shuffle would hold nearly every row of an
input file in a table of the reading task's memory and save nothing. A key
holds only a handful of versions, so no key can be hot however the series
sizes are skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("feed", "symbol")
BAR_KEY = ("feed", "symbol", "seq")


def current_versions(
    versions: DataFrame,
    key: Sequence[str] = BAR_KEY,
    order: str = "ingested_at",
) -> DataFrame:
    """One row per ``key``: the version with the largest ``order``, all columns kept."""
    key = list(key)
    rest = [c for c in versions.columns if c not in key]
    # The bar's number first: it tells most rows apart, so the sort seldom compares texts.
    versions_of_key = Window.partitionBy(*reversed(key)).orderBy(order)
    newest = versions.withColumn("_later", F.lead(F.lit(True)).over(versions_of_key)).where(F.col("_later").isNull())
    return newest.select(*key, *rest)


BAR_COLUMNS = ["feed", "symbol", "seq", "bar_time", "open", "high", "low", "close", "ingested_at"]


def current_bars(minute_bars: DataFrame) -> DataFrame:
    """Current minute bars: ``feed, symbol, seq, bar_time, open, high, low, close, ingested_at``."""
    return current_versions(minute_bars.select(*BAR_COLUMNS)).select(*BAR_COLUMNS)
