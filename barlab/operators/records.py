"""Recorded trade journals: cleaning, numbering, checks and summaries.

A recorded journal holds one row per trade, keyed by strategy, possibly with
repeated rows. Trade order within a strategy is ``entry_time`` then
``trade_id``; a trade is closed when it has a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.functions.prices import SIDES, stop_loss_price, take_profit_price, trade_result
from barlab.functions.timecols import seconds_between
from barlab.operators.journal import equity_curve, journal_statistics
from barlab.operators.running import number_rows

TRADE_ORDER = ["entry_time", "trade_id"]


def trade_chunk() -> Column:
    """Chunk for two-level numbering in trade order: the entry date."""
    return F.to_date("entry_time")


def distinct_trades(records: DataFrame) -> DataFrame:
    """Distinct trade rows; repeated rows count once."""
    return records.distinct()


def closed(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("utility_pips").isNotNull())


def number_closed(trades: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Closed trades with ``id`` = 1, 2, ... per strategy (and ``group``) in trade order."""
    group = ["strategy_id", *(group or [])]
    return number_rows(closed(trades), group, TRADE_ORDER, trade_chunk(), out="id")


def dedup_journal(records: DataFrame) -> DataFrame:
    """Every distinct trade row with ``id`` numbering the strategy's closed trades (NULL when open)."""
    trades = distinct_trades(records)
    numbered = number_closed(trades).select("trade_id", "id")
    return trades.join(numbered, "trade_id", "left")


def records_equity_curve(records: DataFrame) -> DataFrame:
    """Running total of each strategy's closed results in trade order."""
    numbered = number_closed(distinct_trades(records))
    curve = equity_curve(numbered, ["strategy_id"], ["id"], trade_chunk())
    return curve.select("strategy_id", "id", "trade_id", "entry_time", "utility_pips", "equity")


def records_statistics(records: DataFrame, strategies: DataFrame | None = None, by_symbol: bool = False) -> DataFrame:
    """Journal statistics per strategy (every ``strategies`` row) or per strategy and symbol."""
    trades = distinct_trades(records)
    if by_symbol:
        groups = trades.select("strategy_id", "symbol").distinct()
        return journal_statistics(trades, ["strategy_id", "symbol"], TRADE_ORDER, trade_chunk(), groups=groups)
    groups = strategies.select("strategy_id") if strategies is not None else None
    return journal_statistics(trades, ["strategy_id"], TRADE_ORDER, trade_chunk(), groups=groups)


def duration_summary(records: DataFrame) -> DataFrame:
    """Per strategy with a closed trade: closed, same_minute, min_s, max_s, avg_s, open_trades."""
    trades = distinct_trades(records).withColumn("_d", seconds_between(F.col("entry_time"), F.col("exit_time")))
    done = F.col("utility_pips").isNotNull()
    d = F.when(done, F.col("_d"))
    agg = trades.groupBy("strategy_id").agg(
        F.count_if(done).alias("closed"),
        F.count_if(done & (F.col("_d") == 0)).alias("same_minute"),
        F.min(d).alias("min_s"),
        F.max(d).alias("max_s"),
        F.avg(d.cast("double")).alias("avg_s"),
        F.count_if(~done).alias("open_trades"),
    )
    return agg.where(F.col("closed") > 0)


def duration_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed-trade durations per symbol."""
    trades = closed(distinct_trades(records)).withColumn("_d", seconds_between(F.col("entry_time"), F.col("exit_time")))
    q = F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy)
    agg = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("closed"), q.alias("_q"))
    return agg.select(
        "symbol",
        "closed",
        F.col("_q")[0].cast("bigint").alias("p50_s"),
        F.col("_q")[1].cast("bigint").alias("p90_s"),
        F.col("_q")[2].cast("bigint").alias("p99_s"),
    )


def consistency_violations(records: DataFrame, strategies: DataFrame) -> DataFrame:
    """One row per distinct trade and broken journal rule.

    Rules: ``bad_side`` (type not exactly buy or sell), ``partial_close`` (exit
    columns neither all NULL nor all set), ``exit_before_entry``,
    ``bad_barriers`` (barriers do not follow from the strategy's distances;
    skipped when those are NULL) and ``bad_result`` (a closed trade's result
    is not the take-profit or stop-loss distance its exit implies).
    """
    trades = distinct_trades(records)
    args = strategies.select("strategy_id", "take_profit", "stop_loss")
    t = trades.join(args, "strategy_id", "left")
    side, open_price = F.col("type"), F.col("open_price")
    exits = [F.col("close_price").isNull(), F.col("exit_time").isNull(), F.col("utility_pips").isNull()]
    all_null = exits[0] & exits[1] & exits[2]
    all_set = ~exits[0] & ~exits[1] & ~exits[2]
    want_tp = take_profit_price(side, open_price, F.col("take_profit"))
    want_sl = stop_loss_price(side, open_price, F.col("stop_loss"))
    known = F.col("take_profit").isNotNull() & F.col("stop_loss").isNotNull()
    barriers_wrong = known & ((want_tp != F.col("tp_price")) | (want_sl != F.col("sl_price")))
    expected = trade_result(side, open_price, F.col("close_price"), F.col("tp_price"), F.col("sl_price"))
    rules = F.array(
        F.when(~side.isin(*SIDES) | side.isNull(), F.lit("bad_side")),
        F.when(~(all_null | all_set), F.lit("partial_close")),
        F.when(F.col("exit_time") < F.col("entry_time"), F.lit("exit_before_entry")),
        F.when(F.coalesce(barriers_wrong, F.lit(False)), F.lit("bad_barriers")),
        F.when(F.col("utility_pips").isNotNull() & (F.col("utility_pips") != expected), F.lit("bad_result")),
    )
    return t.select("trade_id", "strategy_id", F.explode(F.array_compact(rules)).alias("rule"))
