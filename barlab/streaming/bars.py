"""Streaming bar deliveries into the bar store, hourly bars and one strategy's trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.operators.current import SERIES as _SERIES_TUPLE
from barlab.operators.entries import entry_chunk
from barlab.operators.journal import JOURNAL_COLUMNS, number_journal, resolve_trades
from barlab.functions.timecols import hour_start
from barlab.operators.resample import hourly_bars
from barlab.plans.backtest import Strategy, trade_barriers
from barlab.session import materialize, run_path
from barlab.sources.bar_store import in_partitions, merge_into_store, read_store, with_partitions
from barlab.streaming.runner import run_available

SERIES = list(_SERIES_TUPLE)

TRADE_COLUMNS = [
    "feed", "symbol", "entry_seq", "entry_time", "open_price", "tp_price", "sl_price", "type", "lot_size",
    "exit_seq", "exit_time", "close_price", "duration_s", "utility_pips",
]
TRADE_SCHEMA = (
    "feed string, symbol string, entry_seq bigint, entry_time timestamp_ntz, open_price decimal(7,2), "
    "tp_price decimal(7,2), sl_price decimal(7,2), type string, lot_size decimal(3,2), exit_seq bigint, "
    "exit_time timestamp_ntz, close_price decimal(7,2), duration_s bigint, utility_pips decimal(7,2)"
)


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, cutting its lineage."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert_bars(spark: SparkSession, deliveries: DataFrame, store_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep the bar store current from a stream of bar versions; returns the store.

    Each micro-batch is merged into the store (latest ``ingested_at`` wins,
    only touched partitions are rewritten); merging is idempotent, so a
    replayed batch changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into_store(spark, batch, store_dir)

    run_available(deliveries, apply, checkpoint_dir, "bar_upsert")
    return read_store(spark, store_dir)


def maintain_hourly_bars(
    spark: SparkSession, deliveries: DataFrame, store_dir: str, hourly_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Hourly bars kept current from a stream of bar versions, late and revised bars included.

    Each batch is merged into the bar store; then only the hours the batch
    touches - ``(feed, symbol, hour)`` keys - are rebuilt from the store's
    touched partitions and written under ``<hourly_dir>/batch_id=<id>``. The
    latest batch's row of each hour is current, so the work per batch follows
    the batch, not the history, and a replayed batch rewrites its own folder.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        hours = batch.select(*SERIES, hour_start(F.col("bar_time")).alias("hour_time")).distinct()
        hours = _staged(hours, "hourly-touched")
        store = merge_into_store(spark, batch, store_dir)
        current = store.where(in_partitions(with_partitions(hours, "hour_time")))
        current = current.withColumn("_hour", hour_start(F.col("bar_time"))).join(
            hours.withColumnRenamed("hour_time", "_hour"), [*SERIES, "_hour"], "left_semi"
        ).drop("_hour")
        hourly_bars(current).write.mode("overwrite").parquet(f"{hourly_dir}/batch_id={batch_id}")

    run_available(deliveries, apply, checkpoint_dir, "hourly_bars")
    written = spark.read.parquet(hourly_dir)
    cols = ["seq", "open", "high", "low", "close", "bars"]
    latest = written.groupBy(*SERIES, "hour_time").agg(*[F.max_by(c, "batch_id").alias(c) for c in cols])
    return latest.select(*SERIES, "hour_time", *cols)


def resolve_trades_stream(
    spark: SparkSession,
    deliveries: DataFrame,
    strategy: Strategy,
    store_dir: str,
    trades_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Resolve one strategy's trades while bars arrive; returns the journal of closed trades.

    State is the trades table (every entry, open or closed, partitioned by
    symbol). For each touched series with smallest delivered seq ``s``, a
    trade is recomputed when its entry seq is at least ``s`` (its entry bar
    may be new or revised) or when it is open or exits at seq ``s`` or later
    (a new bar may close it earlier). A trade that exited before ``s`` keeps
    its exit: no bar below ``s`` changed, and the exit is the lowest touching
    seq. For the same reason no bar before ``s`` can close an older trade, so
    the search takes only the bars from the earliest time at or after ``s`` on,
    and a batch's work follows its own span, not the history. The recomputed
    trades and the kept ones replace the touched symbols' partitions.
    """
    strategy.validate()

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = _staged(batch.groupBy(*SERIES).agg(F.min("seq").alias("_s")), "trades-touched")
        store = merge_into_store(spark, batch, store_dir)
        symbols = touched.select("symbol").distinct()
        # By time, not by seq: after the clock turns back, a new entry may close on a bar with a smaller seq than its own.
        since = store.join(F.broadcast(touched), SERIES).where(F.col("seq") >= F.col("_s"))
        since = _staged(since.groupBy(*SERIES).agg(F.min("bar_time").alias("_since")), "trades-since")
        bars = store.select(*SERIES, "seq", "bar_time", "open", "high", "low").join(F.broadcast(since), SERIES)
        bars = materialize(bars.where(F.col("bar_time") >= F.col("_since")).drop("_since"), "trades-bars")
        old = read_store(spark, trades_dir, TRADE_SCHEMA)
        fresh = trade_barriers(bars, strategy).join(touched, SERIES).where(F.col("entry_seq") >= F.col("_s"))
        fresh = fresh.drop("_s")
        if old is None:
            kept = None
            reopen = None
        else:
            old = old.join(symbols, "symbol", "left_semi").select(*TRADE_COLUMNS)
            marked = old.join(touched, SERIES, "left")
            settled = F.col("exit_seq").isNotNull() & (F.col("exit_seq") < F.col("_s"))
            keep_rule = F.col("_s").isNull() | ((F.col("entry_seq") < F.col("_s")) & settled)
            kept = marked.where(keep_rule).select(*TRADE_COLUMNS)
            reopen = marked.where(~keep_rule & (F.col("entry_seq") < F.col("_s"))).select(
                *[c for c in TRADE_COLUMNS[:9]]
            )
        todo = fresh if reopen is None else fresh.unionByName(reopen)
        resolved = resolve_trades(todo, bars).select(*TRADE_COLUMNS)
        result = resolved if kept is None else resolved.unionByName(kept)
        _dynamic_overwrite(_staged(result, "trades-stage"), trades_dir, ["symbol"])

    run_available(deliveries, apply, checkpoint_dir, "trade_resolution")
    trades = spark.read.schema(TRADE_SCHEMA).parquet(trades_dir)
    journal = number_journal(trades, list(SERIES), entry_chunk())
    return journal.select(*SERIES, *JOURNAL_COLUMNS)
