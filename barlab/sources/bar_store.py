"""The bar store: one current row per bar, partitioned by symbol and year, within them by month, sorted by time.

Merging deliveries is an upsert keyed by ``(feed, symbol, seq)`` where the
version with the latest ``ingested_at`` wins. Only the ``(symbol, year, month)``
partitions that the deliveries touch are read and rewritten, so that bars which
arrive day by day do not rewrite all of their year each time:

1. the touched partitions of the store are read (partition pruning) and
   unioned with the deliveries;
2. the union is reduced to current versions and staged in a fresh folder,
   which cuts the lineage back to the store;
3. the staged rows replace exactly those partitions (dynamic overwrite),
   range-partitioned and sorted by time so every file covers a narrow span
   and time filters skip row groups.

Merging the same deliveries again yields the same rows, so a rerun after a
failure is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barlab.operators.current import current_versions
from barlab.session import run_path

STORE_COLUMNS = ["feed", "symbol", "seq", "bar_time", "open", "high", "low", "close", "ingested_at"]
PARTITIONS = ["symbol", "year", "month"]


STORE_SCHEMA = (
    "feed string, symbol string, seq bigint, bar_time timestamp_ntz, open decimal(6,2), high decimal(6,2), "
    "low decimal(6,2), close decimal(6,2), ingested_at timestamp, year int, month int"
)


def read_store(spark: SparkSession, store_path: str, schema: str | None = STORE_SCHEMA) -> DataFrame | None:
    """The store's rows, or None when it does not exist yet; a store without rows has its ``schema`` all the same."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(store_path)
    except AnalysisException:
        return None


def merge_into_store(spark: SparkSession, deliveries: DataFrame, store_path: str) -> DataFrame:
    """Upsert bar deliveries into the store at ``store_path`` and return the store."""
    incoming = deliveries.select(*STORE_COLUMNS)
    existing = read_store(spark, store_path)
    if existing is not None:
        incoming = existing.where(in_partitions(with_partitions(incoming))).select(*STORE_COLUMNS).unionByName(incoming)
    merged = with_partitions(current_versions(incoming, key=("feed", "symbol", "seq")))
    staging = run_path(spark, "bar-store-stage")
    merged.write.parquet(staging)
    staged = spark.read.parquet(staging)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = staged.repartitionByRange(n, *PARTITIONS, "bar_time").sortWithinPartitions(
        *PARTITIONS, "bar_time", "feed", "seq"
    )
    writer = laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*PARTITIONS).parquet(store_path)
    return read_store(spark, store_path)


def with_partitions(rows: DataFrame, time_col: str = "bar_time") -> DataFrame:
    """Add the ``year`` and ``month`` under which the store keeps bars of that time."""
    return rows.withColumns({"year": F.year(time_col), "month": F.month(time_col)})


def in_partitions(rows: DataFrame) -> Column:
    """A filter of literals for the store partitions that ``rows`` (with ``symbol``, ``year`` and ``month``) fall in.

    Literals prune folders when the scan is planned. One value per symbol and
    month reaches the driver.
    """
    months: dict[tuple[int, int], list[str]] = {}
    for symbol, year, month in rows.select(*PARTITIONS).distinct().collect():
        months.setdefault((year, month), []).append(symbol)
    found = F.lit(False)
    for (year, month), symbols in months.items():
        found = found | ((F.col("year") == year) & (F.col("month") == month) & F.col("symbol").isin(symbols))
    return found


def bars_between(
    store: DataFrame, symbol: str, from_time: str, to_time: str, more: list[str] | None = None
) -> DataFrame:
    """Bars of ``symbol`` (exact text) with ``from_time <= bar_time <= to_time`` (inclusive).

    The symbol and year filters prune partitions; the time filter is pushed to
    the Parquet scan, where sorted files let row-group statistics skip data.
    """
    lo = dt.datetime.fromisoformat(from_time)
    hi = dt.datetime.fromisoformat(to_time)
    return store.where(
        (F.col("symbol") == symbol)
        & F.col("year").between(lo.year, hi.year)
        & (F.col("bar_time") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("bar_time") <= F.lit(hi).cast("timestamp_ntz"))
    ).select("feed", "symbol", "seq", "bar_time", "open", "high", "low", "close", *(more or []))
