"""One fixed-rule strategy over every bar series.

A strategy enters at ``start_hour:start_minute`` New York time on every bar
series, at the bar's open, on the ``buy`` or ``sell`` side, with take-profit
and stop-loss distances in pips. Each trade exits at the first bar at or after
its entry that reaches either barrier (see ``barlab.operators.touch``). Trades
are independent and may overlap; a trade that never reaches a barrier stays
open and is left out of the journal.

The functions take current bars (``feed, symbol, seq, bar_time, open, high,
low``) and return lazy DataFrames, so a caller can chain, cache or write them.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.functions.prices import LOT_SIZE, SIDES, TRADE_PRICE
from barlab.functions.timecols import iso_weekday
from barlab.operators.entries import SERIES, add_barriers, entry_chunk, select_entries
from barlab.operators.journal import (
    JOURNAL_COLUMNS,
    equity_curve,
    journal_statistics,
    number_journal,
    resolve_trades,
)
from barlab.operators.running import running_max, running_sum
from barlab.operators.ranges import range_extremes
from barlab.operators.touch import DEFAULT_FANOUT, DEFAULT_LEVELS, block_summaries
from barlab.session import materialize


@dataclass(frozen=True)
class Strategy:
    """Arguments of one fixed-rule strategy."""

    start_hour: int
    start_minute: int
    type_order: str
    take_profit: int
    stop_loss: int
    lot_size: Decimal | float | str

    def validate(self) -> "Strategy":
        """Raise ``ValueError`` for a NULL argument or a side other than exactly 'buy' or 'sell'."""
        for name in ("start_hour", "start_minute", "type_order", "take_profit", "stop_loss", "lot_size"):
            if getattr(self, name) is None:
                raise ValueError(f"strategy argument {name} is NULL")
        if self.type_order not in SIDES:
            raise ValueError(f"invalid order type: {self.type_order!r}; expected 'buy' or 'sell'")
        return self

    def lot(self) -> Decimal:
        return Decimal(str(self.lot_size)).quantize(Decimal("0.01"))


DEFAULT_STRATEGY = Strategy(9, 0, "buy", 10, 5, Decimal("0.20"))


def entries_at_time(bars: DataFrame, hour: int, minute: int, time_col: str = "bar_time") -> DataFrame:
    """Entry bars at ``hour:minute``: ``feed, symbol, id, entry_seq, entry_time, open_price``."""
    if hour is None or minute is None:
        raise ValueError("hour and minute must not be NULL")
    return select_entries(bars, hour, minute, SERIES, time_col)


def trade_barriers(bars: DataFrame, strategy: Strategy, time_col: str = "bar_time") -> DataFrame:
    """Entries with ``tp_price, sl_price, type, lot_size`` for a validated strategy."""
    s = strategy.validate()
    entries = select_entries(bars, s.start_hour, s.start_minute, SERIES, time_col, numbered=False)
    return add_barriers(
        entries,
        F.lit(s.type_order),
        F.lit(int(s.take_profit)),
        F.lit(int(s.stop_loss)),
        F.lit(s.lot()).cast(LOT_SIZE),
    )


def resolved_trades(
    bars: DataFrame,
    strategy: Strategy,
    time_col: str = "bar_time",
    fanout: int = DEFAULT_FANOUT,
    keep_open: bool = True,
    summaries: list[DataFrame] | None = None,
) -> DataFrame:
    """Every entry of the strategy with its exit columns (NULL while open).

    One strategy has one search per entry bar, so the searches are already
    distinct and the search skips its deduplication shuffle. With
    ``keep_open=False`` only closed trades are returned, straight from the
    search.
    """
    trades = trade_barriers(bars, strategy, time_col)
    return resolve_trades(
        trades, bars, SERIES, time_col, fanout, distinct_searches=False, keep_open=keep_open, summaries=summaries)


def journal_of(resolved: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Closed trades numbered per ``keys`` + series by entry_seq, in journal columns."""
    keys = list(keys or [])
    group = [*keys, *SERIES]
    journal = number_journal(resolved, group, entry_chunk())
    return journal.select(*group, *JOURNAL_COLUMNS)


def backtest_journal(bars: DataFrame, strategy: Strategy, time_col: str = "bar_time") -> DataFrame:
    """Journal of closed trades: one row per entry with an exit, ``id`` per series by entry_seq."""
    return journal_of(resolved_trades(bars, strategy, time_col, keep_open=False))


def series_of(bars: DataFrame) -> DataFrame:
    """Distinct ``(feed, symbol)`` of the bars."""
    return bars.select(*SERIES).distinct()


def backtest_statistics(bars: DataFrame, strategy: Strategy, time_col: str = "bar_time") -> DataFrame:
    """Statistics per series, also for series without a closed trade.

    Journal ids follow entry_seq, so the running total is taken in entry_seq
    order straight from the resolved trades, without numbering them first.
    """
    resolved = resolved_trades(bars, strategy, time_col, keep_open=False)
    return journal_statistics(resolved, list(SERIES), ["entry_seq"], entry_chunk(), groups=series_of(bars))


def backtest(bars: DataFrame, strategy: Strategy, time_col: str = "bar_time") -> tuple[DataFrame, DataFrame]:
    """Journal and statistics of one strategy. Persist the journal when reading both."""
    journal = backtest_journal(bars, strategy, time_col)
    return journal, statistics_of(journal, bars)


def statistics_of(journal: DataFrame, bars: DataFrame) -> DataFrame:
    """Statistics of a journal for every series of ``bars``, also without closed trades."""
    return journal_statistics(journal, list(SERIES), ["entry_seq"], entry_chunk(), groups=series_of(bars))


def backtest_equity_curve(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Running total of results per series, trade by trade."""
    journal = backtest_journal(bars, strategy)
    curve = equity_curve(journal, list(SERIES), ["id"], entry_chunk())
    return curve.select(*SERIES, "id", "entry_time", "utility_pips", "equity")


def open_trades(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Entries that never reach either barrier."""
    resolved = resolved_trades(bars, strategy)
    return resolved.where(F.col("exit_seq").isNull()).select(
        *SERIES, "entry_seq", "entry_time", "open_price", "tp_price", "sl_price"
    )


def both_touched_trades(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Closed trades whose exit bar reaches both barriers (the high decides)."""
    resolved = resolved_trades(bars, strategy, keep_open=False)
    return resolved.where(F.col("both_touched")).select(
        *SERIES, "entry_seq", "exit_seq", "type", "utility_pips"
    )


def backtest_by_year(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Statistics per series and calendar year of entry; ids restart each year."""
    resolved = resolved_trades(bars, strategy, keep_open=False).withColumn("year", F.year("entry_time"))
    stats = journal_statistics(resolved, [*SERIES, "year"], ["entry_seq"], entry_chunk())
    return stats.select(*SERIES, "year", *[c for c in stats.columns if c not in (*SERIES, "year")])


def backtest_by_weekday(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Closed trades per series and weekday of entry (1 = Monday)."""
    journal = backtest_journal(bars, strategy)
    u = F.col("utility_pips")
    return journal.groupBy(*SERIES, iso_weekday(F.col("entry_time")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(u > 0).alias("win_trades"),
        F.round(F.sum(u), 0).cast("bigint").alias("net_pips"),
        F.avg(F.col("duration_s").cast("double")).alias("avg_duration_s"),
    )


def backtest_portfolio_statistics(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Statistics over all series as one book, ordered by entry time, feed, symbol, entry_seq."""
    resolved = resolved_trades(bars, strategy, keep_open=False)
    order = ["entry_time", "feed", "symbol", "entry_seq"]
    return journal_statistics(resolved, [], order, F.to_date("entry_time"))


def overnight_trades(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Per series with a closed trade: closed, same_bar, over_one_day, max_duration_s."""
    journal = backtest_journal(bars, strategy)
    d = F.col("duration_s")
    return journal.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("closed"),
        F.count_if(d == 0).alias("same_bar"),
        F.count_if(d > 86400).alias("over_one_day"),
        F.max(d).alias("max_duration_s"),
    )


def concurrent_trades(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Per entry, how many of the series' trades (itself included) are open at its entry time.

    A trade occupies ``[entry_time, exit_time]``, an open trade ``[entry_time, inf)``.
    The count is a sweep: trades started at or before ``t`` minus trades that
    ended before ``t``, both taken from running counts over the series' event
    times, so no pairs of trades are formed.
    """
    resolved = resolved_trades(bars, strategy).select(*SERIES, "entry_seq", "entry_time", "exit_time")
    starts = resolved.select(*SERIES, F.col("entry_time").alias("t"), F.lit(1).alias("d_start"), F.lit(0).alias("d_end"))
    ends = resolved.where(F.col("exit_time").isNotNull()).select(
        *SERIES, F.col("exit_time").alias("t"), F.lit(0).alias("d_start"), F.lit(1).alias("d_end")
    )
    events = starts.unionByName(ends).groupBy(*SERIES, "t").agg(
        F.sum("d_start").alias("n_start"), F.sum("d_end").alias("n_end")
    )
    day = F.to_date("t")
    events = running_sum(events, list(SERIES), ["t"], day, "n_start", "started")
    events = running_sum(events, list(SERIES), ["t"], day, "n_end", "ended_upto")
    # ended strictly before t = ended up to t minus those ending exactly at t.
    events = events.withColumn("open_at", F.col("started") - (F.col("ended_upto") - F.col("n_end")))
    return resolved.join(
        events.select(*SERIES, F.col("t").alias("entry_time"), "open_at"), [*SERIES, "entry_time"], "inner"
    ).select(*SERIES, "entry_seq", "entry_time", F.col("open_at").cast("bigint").alias("open_at_entry"))


def trade_excursions(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """How far price ran for and against each closed trade up to its exit bar.

    One row per closed trade: ``id`` and ``utility_pips`` as in the journal, the
    number of ``bars`` from the entry time to the exit bar, and the distances of
    their highest high and lowest low from the entry price. The search and the
    extremes read the same block summaries.
    """
    summaries = block_summaries(bars.withColumn("time", F.col("bar_time")), SERIES, DEFAULT_LEVELS)
    resolved = resolved_trades(bars, strategy, keep_open=False, summaries=summaries)
    numbered = number_journal(resolved, list(SERIES), entry_chunk())
    trades = materialize(
        numbered.select(*SERIES, "entry_seq", "entry_time", "id", "type", "open_price", "exit_seq", "utility_pips"), "closed-trades")
    runs = range_extremes(trades, summaries, SERIES, "entry_time", "exit_seq")
    up, down = F.col("highest") - F.col("open_price"), F.col("open_price") - F.col("lowest")
    buy = F.col("type") == "buy"
    return trades.join(runs, [*SERIES, "entry_time", "exit_seq"]).select(
        *SERIES, "entry_seq", "id", "utility_pips", "bars",
        F.when(buy, up).otherwise(down).cast(TRADE_PRICE).alias("favourable_pips"),
        F.when(buy, down).otherwise(up).cast(TRADE_PRICE).alias("adverse_pips"),
    )


def drawdown_report(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Largest fall of each series' equity from its running peak, trade by trade.

    Equity starts at zero before the first trade, so the peak is never below
    zero. Per series with a closed trade: ``trades``, ``max_drawdown`` (peak
    minus equity at the worst trade), ``peak_equity`` at that point, and the
    id and entry time of that worst trade (the first one on ties). The
    running total and running peak are both computed in chunks, so no series
    is ordered in one task.
    """
    journal = backtest_journal(bars, strategy)
    curve = equity_curve(journal, list(SERIES), ["id"], entry_chunk())
    peaks = running_max(curve, list(SERIES), ["id"], entry_chunk(), "equity", "_peak")
    peak = F.greatest(F.col("_peak"), F.lit(0).cast("decimal(17,2)"))
    dd = peaks.withColumns({"_peak0": peak, "_dd": (peak - F.col("equity")).cast("decimal(17,2)")})
    worst = F.struct(F.col("_dd"), (-F.col("id")).alias("_neg_id"))
    out = dd.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("trades"),
        F.max_by(F.struct("_dd", "_peak0", "id", "entry_time"), worst).alias("_w"),
    )
    return out.select(
        *SERIES,
        "trades",
        F.col("_w._dd").alias("max_drawdown"),
        F.col("_w._peak0").cast("decimal(17,2)").alias("peak_equity"),
        F.col("_w.id").alias("trough_id"),
        F.col("_w.entry_time").alias("trough_time"),
    )
