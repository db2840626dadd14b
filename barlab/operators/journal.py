"""Trade resolution, journals, equity curves and journal statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlab.functions.prices import exit_price, lower_barrier, to_bigint, trade_result, upper_barrier
from barlab.functions.stats import profit_factor, win_rate
from barlab.functions.timecols import seconds_between
from barlab.operators.running import number_rows, running_sum
from barlab.operators.touch import DEFAULT_FANOUT, DEFAULT_LEVELS, first_touch, touches_nearby
from barlab.session import materialize

SERIES = ("feed", "symbol")

STATISTICS_COLUMNS = [
    "total_trades",
    "win_trades",
    "loss_trades",
    "pips_gains",
    "pips_losses",
    "pips_utility",
    "win_rate",
    "profit_factor",
    "max_pips_utility",
    "min_pips_utility",
]

JOURNAL_COLUMNS = [
    "id",
    "entry_seq",
    "entry_time",
    "type",
    "lot_size",
    "open_price",
    "tp_price",
    "sl_price",
    "close_price",
    "exit_time",
    "duration_s",
    "utility_pips",
]


def resolve_trades(
    trades: DataFrame,
    bars: DataFrame,
    series: Sequence[str] = SERIES,
    time_col: str = "bar_time",
    fanout: int = DEFAULT_FANOUT,
    distinct_searches: bool = True,
    keep_open: bool = True,
    levels: int = DEFAULT_LEVELS,
    summaries: list[DataFrame] | None = None,
    dense: bool = False,
) -> DataFrame:
    """Attach each trade's exit; trades that never close keep NULL exit columns.

    ``trades`` needs the series columns, ``entry_time``, ``open_price``,
    ``tp_price``, ``sl_price`` and ``type``. Adds ``upper``, ``lower``,
    ``exit_seq``, ``exit_time``, ``close_price``, ``duration_s``,
    ``utility_pips`` and ``both_touched``.

    With ``keep_open=False`` only closed trades are returned; when the
    searches are also unique (``distinct_searches=False``) the trade columns
    travel through the search and no join back to the trades is needed.
    ``dense`` is for about as many trades as bars: most then close in one pass
    over the bars near their entry (needs ``entry_seq``).
    """
    series = list(series)
    with_barriers = trades.withColumns(
        {
            "upper": upper_barrier(F.col("tp_price"), F.col("sl_price")),
            "lower": lower_barrier(F.col("tp_price"), F.col("sl_price")),
        }
    )
    extra = ["seq_block"] if "seq_block" in bars.columns else []
    search_bars = bars.select(*series, "seq", F.col(time_col).alias("time"), "high", "low", *extra)
    keys = [*series, "entry_time", "upper", "lower"]
    if not keep_open and not distinct_searches:
        carried = [c for c in with_barriers.columns if c not in keys]
        joined = first_touch(
            with_barriers, search_bars, series, fanout=fanout, levels=levels, distinct=False, carry=carried, summaries=summaries
        )
        joined = joined.select(*with_barriers.columns, "close_seq", "close_time", "close_high", "close_low")
    else:
        near = None
        if dense:
            near = materialize(touches_nearby(with_barriers, search_bars, series), "near-exits")
            with_barriers = near.where(F.col("close_seq").isNull()).select(*with_barriers.columns)
        hits = first_touch(
            with_barriers, search_bars, series, fanout=fanout, levels=levels, distinct=distinct_searches, summaries=summaries)
        joined = with_barriers.join(hits, keys, "left" if keep_open else "inner")
        if near is not None:
            joined = joined.unionByName(near.where(F.col("close_seq").isNotNull()))
    close_price = exit_price(F.col("close_high"), F.col("close_low"), F.col("upper"), F.col("lower"))
    return joined.withColumns(
        {
            "exit_seq": F.col("close_seq"),
            "exit_time": F.col("close_time"),
            "close_price": close_price,
            "duration_s": seconds_between(F.col("entry_time"), F.col("close_time")),
            "both_touched": (F.col("close_high") >= F.col("upper")) & (F.col("close_low") <= F.col("lower")),
        }
    ).withColumn(
        "utility_pips",
        F.when(
            F.col("close_seq").isNotNull(),
            trade_result(F.col("type"), F.col("open_price"), F.col("close_price"), F.col("tp_price"), F.col("sl_price")),
        ),
    ).drop("close_seq", "close_time", "close_high", "close_low")


def number_journal(
    resolved: DataFrame,
    group: Sequence[str],
    chunk: Column,
    order: Sequence[str] = ("entry_seq",),
) -> DataFrame:
    """Closed trades only, with ``id`` = 1, 2, ... per ``group`` in ``order``."""
    closed = resolved.where(F.col("exit_seq").isNotNull())
    return number_rows(closed, list(group), list(order), chunk, out="id")


def equity_curve(
    journal: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: str = "utility_pips",
    out: str = "equity",
) -> DataFrame:
    """Add the running total of ``value`` per ``group`` in ``order`` as decimal(17,2)."""
    curve = running_sum(journal, list(group), list(order), chunk, value, out)
    return curve.withColumn(out, F.col(out).cast("decimal(17,2)"))


def chunk_summaries(
    journal: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: str = "utility_pips",
) -> DataFrame:
    """One row per ``group`` and chunk of closed trades: counts, sums and running-total extremes.

    ``_pmax`` and ``_pmin`` are the extremes of the running total within the
    chunk in ``order``. Chunks combine by a prefix scan (see
    ``statistics_from_chunks``), so a chunk can be recomputed alone when only
    its trades change.
    """
    group = list(group)
    u = F.col(value)
    closed = journal.where(u.isNotNull()).withColumn("_chunk", chunk)
    inside = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = closed.withColumn("_p", F.sum(u).over(inside))
    return local.groupBy(*group, "_chunk").agg(
        F.count(u).alias("_n"),
        F.count_if(u > 0).alias("_wins"),
        F.count_if(u < 0).alias("_losses"),
        F.sum(F.when(u > 0, u)).alias("_gains"),
        F.sum(F.when(u < 0, u)).alias("_lost"),
        F.sum(u).alias("_net"),
        F.max("_p").alias("_pmax"),
        F.min("_p").alias("_pmin"),
    )


def statistics_from_chunks(chunks: DataFrame, group: Sequence[str], groups: DataFrame | None = None) -> DataFrame:
    """Fold chunk summaries in chunk order into the ten statistics per ``group``.

    The running total at a trade is the sum of earlier chunks plus the
    chunk-local running total, so only one row per chunk is ordered.
    """
    group = list(group)
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_net").over(before), F.lit(0)))
    agg = chunks.groupBy(*group).agg(
        F.sum("_n").alias("_n"),
        F.sum("_wins").alias("_wins"),
        F.sum("_losses").alias("_losses"),
        F.sum("_gains").alias("_gains"),
        F.sum("_lost").alias("_lost"),
        F.sum("_net").alias("_net"),
        F.max(F.col("_off") + F.col("_pmax")).alias("_max"),
        F.min(F.col("_off") + F.col("_pmin")).alias("_min"),
    )
    if groups is not None:
        agg = groups.select(*group).join(agg, group, "left")
    total = F.when(F.col("_n") > 0, F.col("_n")).cast("bigint")
    wins = F.coalesce(F.col("_wins"), F.lit(0)).cast("bigint")
    losses = F.coalesce(F.col("_losses"), F.lit(0)).cast("bigint")
    gains = to_bigint(F.col("_gains"))
    lost = to_bigint(F.abs(F.col("_lost")))
    return agg.select(
        *group,
        total.alias("total_trades"),
        wins.alias("win_trades"),
        losses.alias("loss_trades"),
        gains.alias("pips_gains"),
        lost.alias("pips_losses"),
        to_bigint(F.col("_net")).alias("pips_utility"),
        win_rate(wins, total).alias("win_rate"),
        profit_factor(gains, lost).alias("profit_factor"),
        to_bigint(F.col("_max")).alias("max_pips_utility"),
        to_bigint(F.col("_min")).alias("min_pips_utility"),
    )


def journal_statistics(
    journal: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    groups: DataFrame | None = None,
    value: str = "utility_pips",
) -> DataFrame:
    """Ten summary metrics per ``group`` over closed trades (``value`` not NULL).

    ``total_trades`` counts trades (NULL when none); wins and losses count
    results above and below zero; gains and losses are the sums of positive
    results and the size of the sum of negative ones (NULL when none); the
    maxima and minima are those of the running total in ``order``, which
    starts at the first trade, not at zero. Sums round half away from zero to
    integers. When ``groups`` is given, every row of it appears, also without
    trades. Computed as a prefix scan over chunks (``chunk`` must never
    decrease along ``order``).
    """
    return statistics_from_chunks(chunk_summaries(journal, group, order, chunk, value), group, groups)
