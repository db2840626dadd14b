"""Backtests in plain SQL: results as named views, and the first-touch search as a table function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.prices import stop_loss_price, take_profit_price, trade_result
from barlab.jobs.backtests import CURRENT_BARS_CTE, bars
from barlab.operators.entries import SERIES
from barlab.operators.strategies import valid_strategies
from barlab.operators.touch import block_summaries
from barlab.plans import backtest as bt
from barlab.plans.backtest import DEFAULT_STRATEGY, Strategy
from barlab.session import materialize
from barlab.sources.tables import read_table

# Per-series summary that users can write against the two views.
SERIES_SUMMARY_SQL = """
SELECT s.feed, s.symbol, s.total_trades, s.win_rate, s.profit_factor, s.pips_utility,
       j.first_entry, j.last_exit
FROM statistics s
LEFT JOIN (SELECT feed, symbol, min(entry_time) AS first_entry, max(exit_time) AS last_exit
           FROM journal GROUP BY feed, symbol) j
  ON s.feed = j.feed AND s.symbol = j.symbol
"""


def register_backtest_views(spark: SparkSession, bars_df: DataFrame, strategy: Strategy) -> None:
    """Run one backtest and expose its results as temp views ``journal`` and ``statistics``.

    The journal is written once, since both views read it.
    """
    journal = materialize(bt.backtest_journal(bars_df, strategy), "journal-view")
    journal.createOrReplaceTempView("journal")
    bt.statistics_of(journal, bars_df).createOrReplaceTempView("statistics")


def journal_sql_views(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Register the views for the default strategy and answer a plain-SQL summary per series."""
    register_backtest_views(spark, bars(spark, tables_dir), strategy.validate())
    return spark.sql(SERIES_SUMMARY_SQL)


_TOUCHED = "({0}.hi >= greatest(val1, val2) OR {0}.lo <= least(val1, val2))"

# Large blocks after the first that surely holds a touch are skipped; what is left is opened down to the bars.
FIRST_TOUCH_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION first_touch(
  feed STRING, symbol STRING, entry_time TIMESTAMP_NTZ, val1 DECIMAL(7,2), val2 DECIMAL(7,2))
RETURNS TABLE(close_time TIMESTAMP_NTZ, close_price DECIMAL(7,2), time_difference_s BIGINT)
RETURN
SELECT hit.min_t, CAST(CASE WHEN hit.hi >= greatest(val1, val2) THEN hit.hi ELSE hit.lo END AS DECIMAL(7,2)),
       CAST(timestampdiff(SECOND, entry_time, hit.min_t) AS BIGINT)
FROM (
  SELECT min_by(struct(bar.min_t, bar.hi, bar.lo), bar.block) AS hit
  FROM (SELECT min(b.block) AS sure FROM first_touch_large_blocks b
        WHERE b.feed = first_touch.feed AND b.symbol = first_touch.symbol
          AND b.min_t >= entry_time AND {_TOUCHED.format("b")}) AS stop
  JOIN first_touch_large_blocks large
    ON large.feed = first_touch.feed AND large.symbol = first_touch.symbol
   AND large.max_t >= entry_time AND large.block <= coalesce(stop.sure, large.block) AND {_TOUCHED.format("large")}
  JOIN first_touch_blocks small
    ON small.feed = large.feed AND small.symbol = large.symbol AND small.parent = large.block
   AND small.max_t >= entry_time AND {_TOUCHED.format("small")}
  JOIN first_touch_bars bar
    ON bar.feed = small.feed AND bar.symbol = small.symbol AND bar.parent = small.block
   AND bar.min_t >= entry_time AND {_TOUCHED.format("bar")})
WHERE hit IS NOT NULL"""


def register_first_touch(spark: SparkSession, bars_df: DataFrame) -> None:
    """Offer the first-touch search to SQL as ``first_touch(feed, symbol, entry_time, val1, val2)``.

    The table function gives the first bar of the series at or after the time that
    reaches either price, as ``close_time, close_price, time_difference_s``, or no
    row. ``SELECT * FROM first_touch(...)`` answers one question; ``FROM trades t,
    LATERAL first_touch(t.feed, ...)`` answers one per row, in one distributed plan.
    """
    named = bars_df.withColumn("time", F.col("bar_time"))
    for view, level in zip(("bars", "blocks", "large_blocks"), block_summaries(named, SERIES, 2)):
        level.createOrReplaceTempView(f"first_touch_{view}")
    spark.sql(FIRST_TOUCH_FUNCTION)


def missed_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that the desk still holds open although the bars reached a barrier of their strategy.

    Registers the SQL function ``first_touch`` over the current bars and asks it for every open trade.
    """
    register_first_touch(spark, bars(spark, tables_dir))
    side, price = F.col("type_order"), F.col("open_price")
    trades = read_table(spark, tables_dir, "live_trades").where(F.col("utility_pips").isNull()).distinct()
    trades = trades.join(valid_strategies(read_table(spark, tables_dir, "strategies")), "strategy_id").select(
        "trade_id", "strategy_id", *SERIES, "entry_time", "type_order", "open_price",
        take_profit_price(side, price, F.col("take_profit")).alias("tp_price"),
        stop_loss_price(side, price, F.col("stop_loss")).alias("sl_price"),
    )
    found = spark.sql(
        "SELECT * FROM {trades} t, LATERAL first_touch(t.feed, t.symbol, t.entry_time, t.tp_price, t.sl_price)", trades=trades)
    return found.select(
        "trade_id", "strategy_id", *SERIES, "entry_time", "close_time", "close_price", "time_difference_s",
        trade_result(side, price, F.col("close_price"), F.col("tp_price"), F.col("sl_price")).alias("utility_pips"),
    )


# Expected-result SQL (DuckDB, tables as views).
MISSED_EXITS_SQL = "WITH " + CURRENT_BARS_CTE + """,
t AS (SELECT l.*, s.type_order,
             CAST(CASE WHEN type_order = 'buy' THEN open_price + take_profit ELSE open_price - take_profit END AS DECIMAL(7,2)) AS tp,
             CAST(CASE WHEN type_order = 'buy' THEN open_price - stop_loss ELSE open_price + stop_loss END AS DECIMAL(7,2)) AS sl
      FROM (SELECT DISTINCT * FROM live_trades WHERE utility_pips IS NULL) l JOIN strategies s USING (strategy_id)
      WHERE start_hour IS NOT NULL AND start_minute IS NOT NULL AND take_profit IS NOT NULL
        AND stop_loss IS NOT NULL AND lot_size IS NOT NULL AND type_order IN ('buy', 'sell')),
m AS (SELECT t.trade_id, min(b.seq) AS seq FROM t JOIN cur b ON b.feed = t.feed AND b.symbol = t.symbol
       AND b.bar_time >= t.entry_time AND (b.high >= greatest(tp, sl) OR b.low <= least(tp, sl)) GROUP BY t.trade_id),
r AS (SELECT t.*, b.bar_time AS close_time,
             CAST(CASE WHEN b.high >= greatest(tp, sl) THEN b.high ELSE b.low END AS DECIMAL(7,2)) AS close_price
      FROM t JOIN m USING (trade_id) JOIN cur b ON b.feed = t.feed AND b.symbol = t.symbol AND b.seq = m.seq)
SELECT trade_id, strategy_id, feed, symbol, entry_time, close_time, close_price,
       CAST(date_diff('second', entry_time, close_time) AS BIGINT) AS time_difference_s,
       CAST(CASE WHEN (type_order = 'buy' AND close_price > open_price) OR (type_order = 'sell' AND close_price < open_price)
                 THEN abs(open_price - tp) ELSE -abs(open_price - sl) END AS DECIMAL(7,2)) AS utility_pips
FROM r"""
