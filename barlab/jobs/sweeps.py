"""Jobs that run many strategies over the current minute bars."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.jobs.backtests import (
    STATISTICS_COLUMNS_SQL,
    STATISTICS_SELECT,
    SWEEP_TRADES_CTE,
    TRADES_SQL_BODY,
    CURRENT_BARS_CTE,
    bars,
)
from barlab.operators import resample
from barlab.operators.current import current_bars
from barlab.operators.entries import entry_chunk
from barlab.operators.journal import journal_statistics
from barlab.operators.strategies import validate_strategies
from barlab.plans import backtest as bt
from barlab.plans import sweep, win_model
from barlab.plans.backtest import Strategy
from barlab.session import files_state, materialize, table_path, write_table
from barlab.sources.tables import read_table


def _strategies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "strategies")


def strategy_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every strategy's arguments; invalid ones are also written to ``strategy_quarantine``."""
    checked = validate_strategies(_strategies(spark, tables_dir))
    result = write_table(checked, "strategy_validation")
    quarantine = _strategies(spark, tables_dir).join(
        result.where(~F.col("valid")).select("strategy_id", "reason"), "strategy_id"
    )
    quarantine.write.mode("overwrite").parquet(table_path(spark, "strategy_quarantine"))
    return result


def _sweep_dir(spark: SparkSession, tables_dir: str) -> str:
    """A folder for sweeps over exactly these input files, so changed bars or arguments start anew."""
    seen = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("minute_bars", "strategies")]
    digest = hashlib.sha1("\n".join(seen + files_state(spark, seen)).encode()).hexdigest()[:12]
    return table_path(spark, f"sweep-{digest}")


def _run_sweep(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The sweep reduces and writes the bars itself, so that nothing is read when all strategies are done."""
    current = current_bars(read_table(spark, tables_dir, "minute_bars"))
    return sweep.run_sweep(spark, current, _strategies(spark, tables_dir), _sweep_dir(spark, tables_dir))


def strategy_sweep_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal of closed trades of every valid strategy on every series (restartable sweep)."""
    return _run_sweep(spark, tables_dir)[0]


def strategy_sweep_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every valid strategy on every series, also without closed trades.

    The sweep quarantines invalid strategies, writes journal and statistics
    per strategy and skips strategies finished by an earlier, interrupted run.
    """
    return _run_sweep(spark, tables_dir)[1]


def strategy_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three valid strategies per symbol by net pips over all its series."""
    journal = sweep.sweep_journal(bars(spark, tables_dir), _strategies(spark, tables_dir))
    return sweep.strategy_ranking(journal)


def walk_forward_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quarter, per series, the strategy best in the previous quarter and its result."""
    journal = sweep.sweep_journal(bars(spark, tables_dir), _strategies(spark, tables_dir))
    return sweep.walk_forward(journal)


def tp_sl_grid(spark: SparkSession, tables_dir: str, hour: int = 9, minute: int = 0) -> DataFrame:
    """Net result of one entry time over the take-profit x stop-loss grid, both sides."""
    return sweep.tp_sl_grid(bars(spark, tables_dir), hour, minute)


def entry_minute_scan(spark: SparkSession, tables_dir: str, side: str = "buy", tp: int = 10, sl: int = 5) -> DataFrame:
    """Every entry minute of the day for one side and barrier pair."""
    return sweep.entry_minute_scan(bars(spark, tables_dir), side, tp, sl)


def entry_time_heatmap(spark: SparkSession, tables_dir: str, side: str = "buy", tp: int = 10, sl: int = 5) -> DataFrame:
    """Net pips per weekday and entry minute, to see which entry times carry a strategy."""
    return sweep.entry_time_heatmap(bars(spark, tables_dir), side, tp, sl)


def hourly_backtest(
    spark: SparkSession,
    tables_dir: str,
    hour: int = 9,
    side: str = "buy",
    tp: int = 10,
    sl: int = 5,
    lot_size: str = "0.20",
) -> DataFrame:
    """One strategy on hourly bars resampled from the current minute bars; statistics per series."""
    current = current_bars(read_table(spark, tables_dir, "minute_bars"))
    hourly = materialize(resample.hourly_as_bars(resample.hourly_bars(current)), "hourly-bars")
    strategy = Strategy(hour, 0, side, tp, sl, lot_size)
    journal = bt.backtest_journal(hourly, strategy)
    return journal_statistics(journal, ["feed", "symbol"], ["id"], entry_chunk(), groups=bt.series_of(hourly))


# Expected-result SQL (DuckDB, tables as views).
STRATEGY_VALIDATION_SQL = """
SELECT s.strategy_id,
       CASE WHEN s.start_hour IS NULL OR s.start_minute IS NULL OR s.type_order IS NULL OR s.take_profit IS NULL
                 OR s.stop_loss IS NULL OR s.lot_size IS NULL THEN 'null_argument'
            WHEN s.type_order NOT IN ('buy', 'sell') THEN 'bad_side' END IS NULL AS valid,
       CASE WHEN s.start_hour IS NULL OR s.start_minute IS NULL OR s.type_order IS NULL OR s.take_profit IS NULL
                 OR s.stop_loss IS NULL OR s.lot_size IS NULL THEN 'null_argument'
            WHEN s.type_order NOT IN ('buy', 'sell') THEN 'bad_side' END AS reason,
       (SELECT min(o.strategy_id) FROM strategies o
         WHERE o.strategy_id <> s.strategy_id
           AND o.start_hour IS NOT DISTINCT FROM s.start_hour AND o.start_minute IS NOT DISTINCT FROM s.start_minute
           AND o.type_order IS NOT DISTINCT FROM s.type_order AND o.take_profit IS NOT DISTINCT FROM s.take_profit
           AND o.stop_loss IS NOT DISTINCT FROM s.stop_loss AND o.lot_size IS NOT DISTINCT FROM s.lot_size)
         AS duplicate_of
FROM strategies s"""

STRATEGY_SWEEP_JOURNAL_SQL = "WITH " + SWEEP_TRADES_CTE + """
SELECT strategy_id, feed, symbol, id, entry_seq, entry_time, type, lot_size, open_price, tp_price, sl_price,
       close_price, exit_time, duration_s, utility_pips FROM j"""

STRATEGY_SWEEP_STATISTICS_SQL = "WITH " + SWEEP_TRADES_CTE + """,
s AS (SELECT strategy_id, feed, symbol, id, utility_pips AS u FROM j),
k AS (SELECT vs.strategy_id, c.feed, c.symbol FROM vs, (SELECT DISTINCT feed, symbol FROM cur) c),""" + STATISTICS_SELECT.format(
    g="strategy_id, feed, symbol", o="id"
) + """
SELECT strategy_id, feed, symbol, """ + STATISTICS_COLUMNS_SQL + " FROM out"

STRATEGY_RANKING_SQL = "WITH " + SWEEP_TRADES_CTE + """,
p AS (SELECT symbol, strategy_id, CAST(round(sum(utility_pips)) AS BIGINT) AS net_pips, CAST(count(*) AS BIGINT) AS trades
      FROM j GROUP BY symbol, strategy_id),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY net_pips DESC, strategy_id) AS INT) AS rank FROM p)
SELECT symbol, rank, strategy_id, net_pips, trades FROM rk WHERE rank <= 3"""

WALK_FORWARD_SELECTION_SQL = "WITH " + SWEEP_TRADES_CTE + """,
p AS (SELECT strategy_id, feed, symbol, CAST(date_trunc('quarter', entry_time) AS DATE) AS quarter,
             sum(utility_pips) AS net, CAST(count(*) AS BIGINT) AS trades
      FROM j GROUP BY 1, 2, 3, 4),
b AS (SELECT *, row_number() OVER (PARTITION BY feed, symbol, quarter ORDER BY net DESC, strategy_id) AS rn FROM p),
ch AS (SELECT strategy_id, feed, symbol, CAST(quarter + INTERVAL 3 MONTH AS DATE) AS quarter_start,
              CAST(round(net) AS BIGINT) AS prior_pips
       FROM b WHERE rn = 1 AND quarter + INTERVAL 3 MONTH > DATE '2022-01-01'
                 AND quarter + INTERVAL 3 MONTH <= DATE '2023-10-01')
SELECT ch.feed, ch.symbol, ch.quarter_start, ch.strategy_id, ch.prior_pips,
       coalesce(CAST(round(p.net) AS BIGINT), 0) AS pips, coalesce(p.trades, 0) AS trades
FROM ch LEFT JOIN p ON p.strategy_id = ch.strategy_id AND p.feed = ch.feed AND p.symbol = ch.symbol
 AND p.quarter = ch.quarter_start"""

TP_SL_GRID_SQL = "WITH " + CURRENT_BARS_CTE + """,
g AS (SELECT side, tp, sl FROM (VALUES ('buy'), ('sell')) s(side), (VALUES (5), (10), (20), (50), (100), (250)) a(tp),
      (VALUES (5), (10), (20), (50), (100)) b(sl)),
e AS (SELECT feed, symbol, seq AS entry_seq, bar_time AS entry_time, CAST(open AS DECIMAL(7,2)) AS open_price
      FROM cur WHERE hour(bar_time) = 9 AND minute(bar_time) = 0 AND second(bar_time) = 0),
t AS (SELECT g.*, e.*,
        CAST(CASE WHEN side = 'buy' THEN open_price + tp ELSE open_price - tp END AS DECIMAL(7,2)) AS tp_price,
        CAST(CASE WHEN side = 'buy' THEN open_price - sl ELSE open_price + sl END AS DECIMAL(7,2)) AS sl_price
      FROM g, e),
x AS (SELECT *, greatest(tp_price, sl_price) AS up, least(tp_price, sl_price) AS lo FROM t),
m AS (SELECT x.side, x.tp, x.sl, x.feed, x.symbol, x.entry_seq, min(b.seq) AS exit_seq
      FROM x JOIN cur b ON b.feed = x.feed AND b.symbol = x.symbol AND b.bar_time >= x.entry_time
       AND (b.high >= x.up OR b.low <= x.lo) GROUP BY 1, 2, 3, 4, 5, 6),
r AS (SELECT x.*, m.exit_seq,
             CASE WHEN m.exit_seq IS NULL THEN NULL
                  WHEN (x.side = 'buy' AND (CASE WHEN b.high >= x.up THEN b.high ELSE b.low END) > x.open_price)
                    OR (x.side = 'sell' AND (CASE WHEN b.high >= x.up THEN b.high ELSE b.low END) < x.open_price)
                  THEN abs(x.open_price - x.tp_price) ELSE -abs(x.open_price - x.sl_price) END AS u
      FROM x LEFT JOIN m USING (side, tp, sl, feed, symbol, entry_seq)
      LEFT JOIN cur b ON b.feed = x.feed AND b.symbol = x.symbol AND b.seq = m.exit_seq),
a AS (SELECT side, tp, sl, count(*) AS entries, count(exit_seq) AS closed, count(*) FILTER (WHERE u > 0) AS w,
             count(*) FILTER (WHERE u < 0) AS l, count(*) FILTER (WHERE exit_seq IS NULL) AS o, sum(u) AS net
      FROM r GROUP BY 1, 2, 3)
SELECT g.side, CAST(g.tp AS INT) AS tp, CAST(g.sl AS INT) AS sl, CAST(coalesce(a.entries, 0) AS BIGINT) AS entries,
       CAST(coalesce(a.closed, 0) AS BIGINT) AS closed, CAST(coalesce(a.w, 0) AS BIGINT) AS win_trades,
       CAST(coalesce(a.l, 0) AS BIGINT) AS loss_trades, CAST(coalesce(a.o, 0) AS BIGINT) AS open_trades,
       CAST(coalesce(round(a.net), 0) AS BIGINT) AS net_pips
FROM g LEFT JOIN a USING (side, tp, sl)"""

HOURLY_BACKTEST_SQL = """WITH
raw AS (
  SELECT feed, symbol, seq, bar_time, open, high, low, close FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, symbol, seq ORDER BY ingested_at DESC) AS rn
    FROM minute_bars) WHERE rn = 1),
cur AS (
  SELECT feed, symbol, CAST(date_diff('hour', TIMESTAMP '1970-01-01 00:00:00', date_trunc('hour', bar_time)) AS BIGINT) AS seq,
         date_trunc('hour', bar_time) AS bar_time, arg_min_null(open, seq) AS open, max(high) AS high, min(low) AS low,
         arg_max_null(close, seq) AS close
  FROM raw GROUP BY feed, symbol, date_trunc('hour', bar_time))""" + TRADES_SQL_BODY + """,
s AS (SELECT feed, symbol, id, utility_pips AS u FROM j),
k AS (SELECT DISTINCT feed, symbol FROM cur),""" + STATISTICS_SELECT.format(g="feed, symbol", o="id") + """
SELECT feed, symbol, """ + STATISTICS_COLUMNS_SQL + " FROM out"

ENTRY_MINUTE_SCAN_SQL = "WITH " + CURRENT_BARS_CTE + """,
x AS (SELECT feed, symbol, seq AS entry_seq, bar_time AS entry_time, hour(bar_time) AS h, minute(bar_time) AS mi,
             CAST(open AS DECIMAL(7,2)) AS open_price, CAST(open + 10 AS DECIMAL(7,2)) AS up, CAST(open - 5 AS DECIMAL(7,2)) AS lo
      FROM cur WHERE second(bar_time) = 0),
m AS (SELECT x.feed, x.symbol, x.entry_seq, min(b.seq) AS exit_seq
      FROM x JOIN cur b ON b.feed = x.feed AND b.symbol = x.symbol AND b.bar_time >= x.entry_time
       AND (b.high >= x.up OR b.low <= x.lo) GROUP BY 1, 2, 3),
r AS (SELECT x.*, m.exit_seq,
             CASE WHEN m.exit_seq IS NULL THEN NULL
                  WHEN (CASE WHEN b.high >= x.up THEN b.high ELSE b.low END) > x.open_price THEN 10.00 ELSE -5.00 END AS u
      FROM x LEFT JOIN m USING (feed, symbol, entry_seq)
      LEFT JOIN cur b ON b.feed = x.feed AND b.symbol = x.symbol AND b.seq = m.exit_seq)
SELECT CAST(h AS INT) AS hour, CAST(mi AS INT) AS minute, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(exit_seq) AS BIGINT) AS closed, CAST(count(*) FILTER (WHERE u > 0) AS BIGINT) AS win_trades,
       CAST(coalesce(round(sum(u)), 0) AS BIGINT) AS net_pips
FROM r GROUP BY h, mi"""


def trade_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win probability of every open trade of the valid strategies, from a model of the closed ones.

    The held-out metrics of the model are written as table ``win_model_metrics``.
    """
    current = bars(spark, tables_dir)
    strategies = _strategies(spark, tables_dir)
    resolved = materialize(sweep.sweep_resolved(current, strategies), "sweep-trades")
    features = materialize(win_model.trade_features(resolved, current, strategies), "win-features")
    scored, metrics = win_model.train_and_score(features)
    spark.createDataFrame([metrics]).write.mode("overwrite").parquet(table_path(spark, "win_model_metrics"))
    return scored
