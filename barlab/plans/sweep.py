"""Many strategies in one job: sweeps, grids, rankings and walk-forward selection.

All strategies run in one plan keyed by ``strategy_id``: entries come from one
join of the bars with the strategy table on time of day (a small table, which
Spark broadcasts when its measured size allows), and identical searches of
different strategies - same series, entry and barriers - are resolved once
by the first-touch search.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barlab.functions.prices import LOT_SIZE, SIDES, TRADE_PRICE
from barlab.functions.timecols import iso_weekday, quarter_start
from barlab.operators.entries import SERIES, add_barriers, entry_chunk
from barlab.operators.journal import (
    JOURNAL_COLUMNS,
    STATISTICS_COLUMNS,
    journal_statistics,
    number_journal,
    resolve_trades,
)
from barlab.operators.strategies import valid_strategies, validate_strategies
from barlab.operators.touch import DEFAULT_LEVELS, block_summaries
from barlab.session import materialize

TP_GRID = (5, 10, 20, 50, 100, 250)
SL_GRID = (5, 10, 20, 50, 100)


def entry_bars(bars: DataFrame, time_col: str = "bar_time") -> DataFrame:
    """Bars that can open a trade (second 0) with their hour and minute of day."""
    t = F.col(time_col)
    return bars.where(F.second(t) == 0).select(
        *SERIES,
        F.col("seq").alias("entry_seq"),
        t.alias("entry_time"),
        F.col("open").cast(TRADE_PRICE).alias("open_price"),
        F.hour(t).alias("_h"),
        F.minute(t).alias("_m"),
    )


def strategy_trades(bars: DataFrame, strategies: DataFrame, time_col: str = "bar_time") -> DataFrame:
    """One trade per (strategy, entry bar at the strategy's time) with barriers.

    ``strategies`` must hold ``strategy_id, start_hour, start_minute,
    type_order, take_profit, stop_loss, lot_size`` of valid strategies.
    """
    s = strategies.select(
        "strategy_id",
        F.col("start_hour").alias("_h"),
        F.col("start_minute").alias("_m"),
        "type_order",
        "take_profit",
        "stop_loss",
        "lot_size",
    )
    joined = entry_bars(bars, time_col).join(s, ["_h", "_m"], "inner")
    trades = add_barriers(joined, F.col("type_order"), F.col("take_profit"), F.col("stop_loss"), F.col("lot_size"))
    return trades.drop("_h", "_m", "type_order", "take_profit", "stop_loss")


def sweep_resolved(
    bars: DataFrame, strategies: DataFrame, time_col: str = "bar_time", summaries: list[DataFrame] | None = None
) -> DataFrame:
    """Every trade of every valid strategy with its exit (NULL while open)."""
    trades = strategy_trades(bars, valid_strategies(strategies), time_col)
    return resolve_trades(trades, bars, SERIES, time_col, summaries=summaries)


def sweep_journal(bars: DataFrame, strategies: DataFrame, summaries: list[DataFrame] | None = None) -> DataFrame:
    """Closed trades of every valid strategy; ids restart per strategy and series."""
    group = ["strategy_id", *SERIES]
    journal = number_journal(sweep_resolved(bars, strategies, summaries=summaries), group, entry_chunk())
    return journal.select(*group, *JOURNAL_COLUMNS)


def sweep_statistics(bars: DataFrame, strategies: DataFrame, journal: DataFrame | None = None) -> DataFrame:
    """Statistics per valid strategy and series, also for pairs without a closed trade.

    The output has one row per (strategy, series) by definition; the pairs are
    the product of the valid strategy ids and the distinct series, two key-only
    sets, and the trade statistics join onto them.
    """
    journal = journal if journal is not None else sweep_journal(bars, strategies)
    pairs = valid_strategies(strategies).select("strategy_id").crossJoin(bars.select(*SERIES).distinct())
    group = ["strategy_id", *SERIES]
    return journal_statistics(journal, group, ["id"], entry_chunk(), groups=pairs)


def strategy_ranking(journal: DataFrame, top: int = 3) -> DataFrame:
    """Top ``top`` strategies per symbol by net pips over all its feeds; ties to the smaller id."""
    per_pair = journal.groupBy("symbol", "strategy_id").agg(
        F.round(F.sum("utility_pips"), 0).cast("bigint").alias("net_pips"),
        F.count(F.lit(1)).alias("trades"),
    )
    order = Window.partitionBy("symbol").orderBy(F.col("net_pips").desc(), F.col("strategy_id").asc())
    ranked = per_pair.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("symbol", "rank", "strategy_id", "net_pips", "trades")


def _grid(spark, hour: int, minute: int) -> DataFrame:
    rows = [(i, side, tp, sl) for i, (side, tp, sl) in enumerate((s, t, l) for s in SIDES for t in TP_GRID for l in SL_GRID)]
    grid = spark.createDataFrame(rows, "strategy_id bigint, type_order string, take_profit int, stop_loss int")
    return grid.select(
        "strategy_id",
        F.lit(hour).alias("start_hour"),
        F.lit(minute).alias("start_minute"),
        "type_order",
        "take_profit",
        "stop_loss",
        F.lit(1).cast(LOT_SIZE).alias("lot_size"),
    )


def _outcomes(resolved: DataFrame, keys: list[str]) -> DataFrame:
    u = F.col("utility_pips")
    done = F.col("exit_seq").isNotNull()
    return resolved.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(done).alias("closed"),
        F.count_if(u > 0).alias("win_trades"),
        F.count_if(u < 0).alias("loss_trades"),
        F.count_if(~done).alias("open_trades"),
        F.coalesce(F.round(F.sum(u), 0).cast("bigint"), F.lit(0).cast("bigint")).alias("net_pips"),
    )


def tp_sl_grid(bars: DataFrame, hour: int, minute: int) -> DataFrame:
    """Net result of one entry time over both sides and the take-profit x stop-loss grid (60 points)."""
    grid = _grid(bars.sparkSession, hour, minute)
    resolved = resolve_trades(strategy_trades(bars, grid), bars, SERIES)
    stats = _outcomes(resolved, ["strategy_id"])
    out = grid.join(stats, "strategy_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("type_order").alias("side"),
        F.col("take_profit").alias("tp"),
        F.col("stop_loss").alias("sl"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("entries", "closed", "win_trades", "loss_trades", "open_trades", "net_pips")],
    )


def entry_minute_scan(bars: DataFrame, side: str, tp: int, sl: int, by_weekday: bool = False) -> DataFrame:
    """Every entry minute of the day for one side and barrier pair, across all series.

    Every bar at second 0 is the entry of the strategy for its hour and minute.
    """
    if side not in SIDES or tp is None or sl is None:
        raise ValueError("side must be 'buy' or 'sell' and tp, sl must be set")
    entries = entry_bars(bars)
    trades = add_barriers(entries, F.lit(side), F.lit(int(tp)), F.lit(int(sl)), F.lit(1).cast(LOT_SIZE))
    resolved = resolve_trades(trades, bars, SERIES, dense=True)
    resolved = resolved.withColumnRenamed("_h", "hour").withColumnRenamed("_m", "minute")
    keys = ["hour", "minute"]
    if by_weekday:
        resolved, keys = resolved.withColumn("weekday", iso_weekday(F.col("entry_time"))), ["weekday", *keys]
    return _outcomes(resolved, keys).select(*keys, "entries", "closed", "win_trades", "net_pips")


def entry_time_heatmap(bars: DataFrame, side: str, tp: int, sl: int) -> DataFrame:
    """The figures of ``entry_minute_scan`` by weekday of the entry (1 = Monday ... 7 = Sunday)."""
    return entry_minute_scan(bars, side, tp, sl, by_weekday=True)


def walk_forward(
    journal: DataFrame,
    first_quarter: dt.date = dt.date(2022, 1, 1),
    last_quarter: dt.date = dt.date(2023, 10, 1),
) -> DataFrame:
    """Per series and quarter: the strategy with the best net pips in the previous quarter, and how it then did.

    Candidates are strategies with a closed trade on the series in the previous
    quarter; ties go to the smaller id. ``pips`` is 0 and ``trades`` 0 when the
    chosen strategy has no trade in the quarter.
    """
    q = quarter_start(F.col("entry_time"))
    perf = journal.groupBy("strategy_id", *SERIES, q.alias("quarter")).agg(
        F.sum("utility_pips").alias("_net"), F.count(F.lit(1)).alias("trades")
    )
    order = Window.partitionBy(*SERIES, "quarter").orderBy(F.col("_net").desc(), F.col("strategy_id").asc())
    best = perf.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    nxt = F.add_months(F.col("quarter"), 3)
    chosen = best.select(
        "strategy_id", *SERIES, nxt.alias("quarter_start"), F.round(F.col("_net"), 0).cast("bigint").alias("prior_pips")
    ).where(
        (F.col("quarter_start") > F.lit(first_quarter)) & (F.col("quarter_start") <= F.lit(last_quarter))
    )
    then = perf.select(
        "strategy_id", *SERIES, F.col("quarter").alias("quarter_start"),
        F.round(F.col("_net"), 0).cast("bigint").alias("pips"), F.col("trades").alias("trades"),
    )
    out = chosen.join(then, ["strategy_id", *SERIES, "quarter_start"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *SERIES, "quarter_start", "strategy_id", "prior_pips",
        F.coalesce("pips", zero).alias("pips"), F.coalesce("trades", zero).alias("trades"),
    )



def _read_or_none(spark, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _write_batch(rows: DataFrame, path: str) -> None:
    """Replace exactly the batch that ``rows`` hold."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def run_sweep(
    spark: SparkSession,
    bars: DataFrame,
    strategies: DataFrame,
    out_dir: str,
    batch_size: int = 300,
) -> tuple[DataFrame, DataFrame]:
    """Backtest every valid strategy on every series, restartably; returns ``(journal, statistics)``.

    Layout under ``out_dir``:

    * ``quarantine`` - invalid strategies with the reason they failed validation;
    * ``journal`` and ``statistics`` - partitioned by ``batch``, the smallest
      strategy id of the batch;
    * ``done`` - ids of strategies whose results are written.

    Strategies run in batches of ``batch_size`` (by id); each batch is one
    distributed job whose partition replaces any partial output of an
    interrupted earlier attempt (dynamic partition overwrite), and only then
    are its ids recorded as done. A restarted sweep skips the recorded
    strategies. The current bars are written and summarised once per run, for
    all batches, and not at all when no strategy is pending. Only strategy ids - bounded by the strategies table, not by
    the bars - reach the driver.
    """
    checked = validate_strategies(strategies)
    checked.where(~F.col("valid")).join(strategies, "strategy_id").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    valid = valid_strategies(strategies)
    done = _read_or_none(spark, f"{out_dir}/done", "strategy_id bigint")
    pending = valid if done is None else valid.join(done, "strategy_id", "left_anti")
    ids = [r["strategy_id"] for r in pending.select("strategy_id").orderBy("strategy_id").collect()]
    if ids:
        staged = materialize(bars.select(*SERIES, "seq", "bar_time", "open", "high", "low"), "sweep-bars")
        summaries = block_summaries(staged.withColumn("time", F.col("bar_time")), SERIES, DEFAULT_LEVELS)
        series = staged.select(*SERIES).distinct()
        for start in range(0, len(ids), batch_size):
            batch_ids = ids[start : start + batch_size]
            tag = F.lit(batch_ids[0]).cast("bigint").alias("batch")
            batch = valid.where(F.col("strategy_id").isin(batch_ids))
            journal = sweep_journal(staged, batch, summaries)
            _write_batch(journal.select("*", tag), f"{out_dir}/journal")
            written = spark.read.schema(f"{SWEEP_JOURNAL_SCHEMA}, batch bigint").parquet(f"{out_dir}/journal").where(F.col("batch") == batch_ids[0]).drop("batch")
            pairs = batch.select("strategy_id").crossJoin(series)
            stats = journal_statistics(written, ["strategy_id", *SERIES], ["id"], entry_chunk(), groups=pairs)
            _write_batch(stats.select("*", tag), f"{out_dir}/statistics")
            spark.createDataFrame([(i,) for i in batch_ids], "strategy_id bigint").write.mode("append").parquet(
                f"{out_dir}/done"
            )
    keep = valid.select("strategy_id")
    journal = _read_or_none(spark, f"{out_dir}/journal", SWEEP_JOURNAL_SCHEMA)
    stats = _read_or_none(spark, f"{out_dir}/statistics", SWEEP_STATISTICS_SCHEMA)
    if journal is None:
        journal = spark.createDataFrame([], SWEEP_JOURNAL_SCHEMA)
    if stats is None:
        stats = spark.createDataFrame([], SWEEP_STATISTICS_SCHEMA)
    journal = journal.join(keep, "strategy_id", "left_semi").select("strategy_id", *SERIES, *JOURNAL_COLUMNS)
    stats = stats.join(keep, "strategy_id", "left_semi").select("strategy_id", *SERIES, *STATISTICS_COLUMNS)
    return journal, stats


SWEEP_JOURNAL_SCHEMA = (
    "strategy_id bigint, feed string, symbol string, id bigint, entry_seq bigint, entry_time timestamp_ntz, "
    "type string, lot_size decimal(3,2), open_price decimal(7,2), tp_price decimal(7,2), sl_price decimal(7,2), "
    "close_price decimal(7,2), exit_time timestamp_ntz, duration_s bigint, utility_pips decimal(7,2)"
)
SWEEP_STATISTICS_SCHEMA = (
    "strategy_id bigint, feed string, symbol string, total_trades bigint, win_trades bigint, loss_trades bigint, "
    "pips_gains bigint, pips_losses bigint, pips_utility bigint, win_rate string, profit_factor decimal(20,2), "
    "max_pips_utility bigint, min_pips_utility bigint"
)
