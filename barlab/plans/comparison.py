"""Comparisons of backtests: across revisions of the bars, with recorded trades, and between strategies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlab.functions.prices import TRADE_PRICE
from barlab.operators.entries import SERIES
from barlab.operators.journal import resolve_trades
from barlab.operators.ranges import range_extremes
from barlab.operators.strategies import valid_strategies
from barlab.operators.touch import DEFAULT_LEVELS, block_summaries
from barlab.plans.sweep import strategy_trades, sweep_resolved
from barlab.session import materialize

PRICES = ("open", "high", "low")
OUTCOME = ("open_price", "exit_time", "close_price", "utility_pips")
#: Last seq of a trade that is still open.
NO_END = 1 << 60
#: Strategies on each side of one task's correlation matrix.
STRATEGY_BLOCK = 256


def first_and_final(versions: DataFrame) -> DataFrame:
    """One row per bar: its latest prices, and as ``first_<price>`` those of its earliest version."""
    return versions.groupBy(*SERIES, "seq").agg(
        F.min("bar_time").alias("bar_time"),
        *[F.max_by(c, "ingested_at").alias(c) for c in PRICES],
        *[F.min_by(c, "ingested_at").alias(f"first_{c}") for c in PRICES],
    )


def _if_closed(column: str) -> Column:
    return F.when(F.col("exit_seq").isNotNull(), F.col(column))


def revision_impact(versions: DataFrame, strategies: DataFrame) -> DataFrame:
    """Trades of the valid strategies that came out differently on the first versions of the bars.

    The strategies run once on the final bars. A trade can only have gone otherwise
    if its entry bar or a bar between its entry and exit was revised, so just these
    trades run again on the first versions. They are found by counting revised bars
    in each trade's range.
    """
    both = materialize(first_and_final(versions), "bar-versions")
    final = both.select(*SERIES, "seq", "bar_time", *PRICES)
    first = both.select(*SERIES, "seq", "bar_time", *[F.col(f"first_{c}").alias(c) for c in PRICES])
    differs = [F.col(c) != F.col(f"first_{c}") for c in PRICES]
    revised = materialize(both.where(differs[0] | differs[1] | differs[2]), "revised-bars")

    trades = sweep_resolved(final, strategies).withColumn("_last", F.coalesce("exit_seq", F.lit(NO_END)))
    trades = materialize(trades, "sweep-trades")
    summaries = block_summaries(revised.withColumn("time", F.col("bar_time")), SERIES, DEFAULT_LEVELS)
    met = range_extremes(trades, summaries, SERIES, "entry_time", "_last").select(*SERIES, "entry_time", "_last", "bars")
    moved = revised.where(differs[0]).select(
        *SERIES, F.col("seq").alias("entry_seq"), (F.col("first_open") - F.col("open")).alias("_moved"))
    again = (
        trades.join(met, [*SERIES, "entry_time", "_last"], "left").join(moved, [*SERIES, "entry_seq"], "left")
        .where(F.col("bars").isNotNull() | F.col("_moved").isNotNull())
    )
    again = materialize(again, "trades-to-repeat")

    key = ["strategy_id", *SERIES, "entry_seq"]
    shift = F.coalesce("_moved", F.lit(0))
    earlier = again.select(*key, "entry_time", "type", *[
        (F.col(c) + shift).cast(TRADE_PRICE).alias(c) for c in ("open_price", "tp_price", "sl_price")])
    earlier = resolve_trades(earlier, first, SERIES).select(*key, *[_if_closed(c).alias(f"first_{c}") for c in OUTCOME])
    later = again.select(*key, "entry_time", *[_if_closed(c).alias(f"final_{c}") for c in OUTCOME])
    same = F.lit(True)
    for c in OUTCOME:
        same = same & F.col(f"first_{c}").eqNullSafe(F.col(f"final_{c}"))
    zero = F.lit(0)
    return later.join(earlier, key).where(~same).select(
        *key, "entry_time", *[f"{run}_{c}" for c in OUTCOME for run in ("first", "final")],
        (F.coalesce("final_utility_pips", zero) - F.coalesce("first_utility_pips", zero)).cast("decimal(8,2)").alias("pips_change"),
    )


def recorded_vs_backtest(recorded: DataFrame, strategies: DataFrame, bars: DataFrame) -> DataFrame:
    """Recorded closed trades beside those that a backtest gives for the same strategies and series.

    ``recorded`` holds distinct trades ``trade_id, strategy_id, feed, symbol,
    entry_time, open_price, exit_time, utility_pips``. Trades of one strategy and
    series that share their entry time pair in order: by ``trade_id`` on the
    recorded side, by ``entry_seq`` on the other. ``status`` is 'same', 'differs',
    'only_recorded' or 'only_backtest'.
    """
    pairs = recorded.select("strategy_id", *SERIES).distinct()
    trades = strategy_trades(bars, valid_strategies(strategies)).join(pairs, ["strategy_id", *SERIES], "left_semi")
    fresh = resolve_trades(trades, bars, SERIES).where(F.col("exit_seq").isNotNull())

    key = ["strategy_id", *SERIES, "entry_time"]
    values = ("open_price", "exit_time", "utility_pips")

    def side(rows: DataFrame, order: str, name: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy(*key).orderBy(order))
        return rows.select(*key, nth.alias("nth"), order, *[F.col(c).alias(f"{name}_{c}") for c in values])

    both = side(recorded, "trade_id", "recorded").join(side(fresh, "entry_seq", "backtest"), [*key, "nth"], "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"recorded_{c}").eqNullSafe(F.col(f"backtest_{c}"))
    status = (
        F.when(F.col("entry_seq").isNull(), "only_recorded").when(F.col("trade_id").isNull(), "only_backtest")
        .when(same, "same").otherwise("differs")
    )
    zero = F.lit(0)
    difference = F.coalesce("recorded_utility_pips", zero) - F.coalesce("backtest_utility_pips", zero)
    return both.select(
        *key, "nth", status.alias("status"), "trade_id", "entry_seq",
        *[f"{name}_{c}" for c in values for name in ("recorded", "backtest")],
        difference.cast("decimal(8,2)").alias("pips_diff"),
    )


def strategy_correlation(journal: DataFrame, block: int = STRATEGY_BLOCK) -> DataFrame:
    """Pearson correlation of the daily results of every two strategies, and the days on which both lost.

    A strategy's daily result sums its ``utility_pips`` by date of exit and is 0 on
    dates when only others closed a trade. Strategies are cut into blocks; a task
    multiplies the daily results of two blocks, so its matrices are bounded by the
    number of dates and the block size, however many strategies there are.
    """
    daily = materialize(
        journal.groupBy("strategy_id", F.to_date("exit_time").alias("date")).agg(F.sum("utility_pips").cast("double").alias("pips")),
        "daily-results")
    dates = daily.select("date").distinct().count()
    blocks = max(1, -(-daily.select("strategy_id").distinct().count() // block))
    of = F.pmod(F.xxhash64("strategy_id"), F.lit(blocks)).cast("int")
    # The rows of a block go to the pairs of blocks that it takes part in.
    dealt = daily.withColumn("_of", of).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "strategy_id", "date", "pips", "_of", F.least("_of", "_other").alias("_a"), F.greatest("_of", "_other").alias("_b"))

    def correlated(rows: pd.DataFrame) -> pd.DataFrame:
        day = pd.factorize(rows["date"])[0]

        def results(part: int) -> tuple[np.ndarray, np.ndarray]:
            here = (rows["_of"] == part).to_numpy()
            at, ids = pd.factorize(rows["strategy_id"][here], sort=True)
            out = np.zeros((dates, len(ids)))  # dates without a row of either block are zeros like others
            out[day[here], at] = rows["pips"][here]
            return np.asarray(ids), out

        (ids_a, a), (ids_b, b) = results(rows["_a"].iloc[0]), results(rows["_b"].iloc[0])
        centred = [x - x.mean(0) for x in (a, b)]
        norms = [np.where(x.min(0) == x.max(0), np.nan, np.sqrt((c**2).sum(0))) for x, c in zip((a, b), centred)] if dates else [a, b]
        found = centred[0].T @ centred[1] / np.outer(*norms)
        lost = (a < 0).astype(float).T @ (b < 0)
        i, j = np.nonzero(ids_a[:, None] < ids_b[None, :]) if rows["_a"].iloc[0] == rows["_b"].iloc[0] else np.indices(found.shape).reshape(2, -1)
        low, high = np.minimum(ids_a[i], ids_b[j]), np.maximum(ids_a[i], ids_b[j])
        return pd.DataFrame({"strategy_a": low, "strategy_b": high, "correlation": np.round(found[i, j], 6), "both_lost": lost[i, j].astype(np.int64)})

    found = dealt.groupBy("_a", "_b").applyInPandas(correlated, "strategy_a bigint, strategy_b bigint, correlation double, both_lost bigint")
    return found.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))
