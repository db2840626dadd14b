"""Backtest jobs over the current minute bars.

Every job reads ``minute_bars``, reduces it to current bars and runs the
default strategy (entry 09:00 New York, buy, take-profit 10, stop-loss 5, lot
0.20) unless given another ``Strategy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.prices import lower_barrier, upper_barrier
from barlab.functions.timecols import at_time_of_day, seconds_between
from barlab.operators.counting import count_at_or_after
from barlab.operators.current import current_bars
from barlab.operators.touch import first_touch
from barlab.plans import backtest as bt
from barlab.plans.backtest import DEFAULT_STRATEGY, Strategy
from barlab.session import materialize, write_table
from barlab.sources.tables import read_table


SEARCH_COLUMNS = ["feed", "symbol", "seq", "bar_time", "open", "high", "low"]


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current minute bars of ``tables_dir`` with the columns backtests read, materialized once.

    Column pruning drops the unused columns' aggregates from the reduction.
    """
    current = current_bars(read_table(spark, tables_dir, "minute_bars")).select(*SEARCH_COLUMNS)
    return materialize(current, "current-bars")


def _bars_at(spark: SparkSession, tables_dir: str, hour: int, minute: int) -> DataFrame:
    """Current bars of one time of day. All versions of a bar share its time, so the filter comes before the reduction."""
    versions = read_table(spark, tables_dir, "minute_bars").where(at_time_of_day(F.col("bar_time"), hour, minute))
    return current_bars(versions).select(*SEARCH_COLUMNS)


def entries_at_time(spark: SparkSession, tables_dir: str, hour: int = 9, minute: int = 0) -> DataFrame:
    """Entry bars at ``hour:minute`` on every series, numbered per series."""
    return bt.entries_at_time(_bars_at(spark, tables_dir, hour, minute), hour, minute)


def trade_barriers(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Entries with take-profit and stop-loss prices for the strategy's side."""
    strategy.validate()
    return bt.trade_barriers(_bars_at(spark, tables_dir, strategy.start_hour, strategy.start_minute), strategy).select(
        "feed", "symbol", "entry_seq", "entry_time", "open_price", "tp_price", "sl_price", "type", "lot_size"
    )


def backtest_journal(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Journal of closed trades, written as table ``journal`` (replacing the previous run)."""
    strategy.validate()
    return write_table(bt.backtest_journal(bars(spark, tables_dir), strategy), "journal")


def backtest_statistics(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Statistics per series, written as table ``statistics`` (replacing the previous run)."""
    strategy.validate()
    return write_table(bt.backtest_statistics(bars(spark, tables_dir), strategy), "statistics")


def backtest_run(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """One search for both results: writes tables ``journal`` and ``statistics``, the latter from the journal's trades."""
    strategy.validate()
    current = bars(spark, tables_dir)
    journal = write_table(bt.backtest_journal(current, strategy), "journal")
    return write_table(bt.statistics_of(journal, current), "statistics")


def backtest_equity_curve(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Running total of results per series."""
    return bt.backtest_equity_curve(bars(spark, tables_dir), strategy)


def open_trades(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Entries that never reach a barrier."""
    return bt.open_trades(bars(spark, tables_dir), strategy)


def both_touched_trades(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Closed trades whose exit bar reaches both barriers."""
    return bt.both_touched_trades(bars(spark, tables_dir), strategy)


def backtest_by_year(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Statistics per series and year of entry."""
    return bt.backtest_by_year(bars(spark, tables_dir), strategy)


def backtest_by_weekday(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Closed trades per series and weekday of entry."""
    return bt.backtest_by_weekday(bars(spark, tables_dir), strategy)


def backtest_portfolio_statistics(
    spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Statistics over all series as one book."""
    return bt.backtest_portfolio_statistics(bars(spark, tables_dir), strategy)


def overnight_trades(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Trades held past one day, per series."""
    return bt.overnight_trades(bars(spark, tables_dir), strategy)


def concurrent_trades(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Trades open at once at each entry, per series."""
    return bt.concurrent_trades(bars(spark, tables_dir), strategy)


def drawdown_report(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Largest fall of equity from its running peak, per series."""
    return bt.drawdown_report(bars(spark, tables_dir), strategy)


def trade_excursions(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """How far price ran for and against each closed trade before its exit, to size take-profit and stop-loss."""
    return bt.trade_excursions(bars(spark, tables_dir), strategy.validate())


def _probe_searches(probes: DataFrame) -> DataFrame:
    return probes.dropDuplicates(["probe_id"]).withColumns(
        {
            "upper": upper_barrier(F.col("val1"), F.col("val2")),
            "lower": lower_barrier(F.col("val1"), F.col("val2")),
        }
    )


def _probe_hits(probes: DataFrame, current: DataFrame) -> DataFrame:
    searches = _probe_searches(probes)
    extra = ["seq_block"] if "seq_block" in current.columns else []
    search_bars = current.select("feed", "symbol", "seq", F.col("bar_time").alias("time"), "high", "low", *extra)
    hits = first_touch(searches, search_bars)
    return searches.join(hits, ["feed", "symbol", "entry_time", "upper", "lower"], "inner")


def probe_first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every distinct probe: its first bar at or after entry_time that reaches either price."""
    probes = read_table(spark, tables_dir, "probes")
    found = _probe_hits(probes, bars(spark, tables_dir))
    return found.select(
        "probe_id",
        F.col("close_time"),
        F.col("close_seq"),
        F.when(F.col("close_high") >= F.col("upper"), F.col("close_high"))
        .otherwise(F.col("close_low"))
        .cast("decimal(7,2)")
        .alias("close_price"),
        seconds_between(F.col("entry_time"), F.col("close_time")).alias("time_difference_s"),
        ((F.col("close_high") >= F.col("upper")) & (F.col("close_low") <= F.col("lower"))).alias("both_touched"),
    )


def probe_unresolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct probe without a match, with the reason and the bars at or after its time.

    ``bars_after`` comes from per-series hourly counts: the probe reads the
    whole hours after its time from a running count and the bars of its own
    hour directly, so no probe is paired with every bar of its series.
    """
    probes = read_table(spark, tables_dir, "probes")
    current = bars(spark, tables_dir)
    searches = _probe_searches(probes)
    extra = ["seq_block"] if "seq_block" in current.columns else []
    hits = first_touch(
        searches, current.select("feed", "symbol", "seq", F.col("bar_time").alias("time"), "high", "low", *extra)
    )
    missing = searches.join(hits, ["feed", "symbol", "entry_time", "upper", "lower"], "left_anti")
    counted = count_at_or_after(missing, current, ["feed", "symbol"], "entry_time", "bar_time", "bars_after")
    known = current.select("feed", "symbol").distinct().withColumn("_known", F.lit(True))
    out = counted.join(known, ["feed", "symbol"], "left")
    reason = (
        F.when(F.col("_known").isNull(), "no_series")
        .when(F.col("bars_after") == 0, "after_end")
        .otherwise("not_reached")
    )
    return out.select("probe_id", reason.alias("reason"), F.col("bars_after").cast("bigint"))


def single_probe_first_touch(
    spark: SparkSession,
    tables_dir: str,
    feed: str | None = None,
    symbol: str | None = None,
    entry_time: str | None = None,
    val1: str | None = None,
    val2: str | None = None,
) -> DataFrame:
    """Zero or one row for one probe given as arguments: close_time, close_price, time_difference_s.

    Without arguments the probe with the smallest probe_id of the ``probes``
    table is answered.
    """
    if feed is None:
        first = read_table(spark, tables_dir, "probes").orderBy("probe_id").first()
        if first is None:
            return spark.createDataFrame([], "close_time timestamp_ntz, close_price decimal(7,2), time_difference_s bigint")
        feed, symbol, entry_time = first["feed"], first["symbol"], str(first["entry_time"])
        val1 = None if first["val1"] is None else str(first["val1"])
        val2 = None if first["val2"] is None else str(first["val2"])
    probe = spark.createDataFrame(
        [(feed, symbol, entry_time, val1, val2)], "feed string, symbol string, t string, v1 string, v2 string"
    ).select(
        "feed",
        "symbol",
        F.to_timestamp_ntz("t").alias("entry_time"),
        F.col("v1").cast("decimal(7,2)").alias("val1"),
        F.col("v2").cast("decimal(7,2)").alias("val2"),
        F.lit(0).cast("bigint").alias("probe_id"),
    )
    versions = read_table(spark, tables_dir, "minute_bars").where((F.col("feed") == feed) & (F.col("symbol") == symbol))
    current = materialize(current_bars(versions).select(*SEARCH_COLUMNS), "current-bars")
    found = _probe_hits(probe, current)
    return found.select(
        "close_time",
        F.when(F.col("close_high") >= F.col("upper"), F.col("close_high"))
        .otherwise(F.col("close_low"))
        .cast("decimal(7,2)")
        .alias("close_price"),
        seconds_between(F.col("entry_time"), F.col("close_time")).alias("time_difference_s"),
    )


# Expected-result SQL (DuckDB, tables as views) for the default strategy 09:00 buy 10 / 5, lot 0.20.
# The exit is found by a plain theta join, independent of the block search.
CURRENT_BARS_CTE = """
cur AS (
  SELECT feed, symbol, seq, bar_time, open, high, low, close FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, symbol, seq ORDER BY ingested_at DESC) AS rn
    FROM minute_bars) WHERE rn = 1)"""

TRADES_SQL_BODY = """,
e AS (
  SELECT feed, symbol, seq AS entry_seq, bar_time AS entry_time, CAST(open AS DECIMAL(7,2)) AS open_price
  FROM cur WHERE hour(bar_time) = 9 AND minute(bar_time) = 0 AND second(bar_time) = 0),
t AS (
  SELECT *, CAST(open_price + 10 AS DECIMAL(7,2)) AS tp_price, CAST(open_price - 5 AS DECIMAL(7,2)) AS sl_price
  FROM e),
x AS (SELECT *, greatest(tp_price, sl_price) AS up, least(tp_price, sl_price) AS lo FROM t),
m AS (
  SELECT x.feed, x.symbol, x.entry_seq, min(b.seq) AS exit_seq
  FROM x JOIN cur b ON b.feed = x.feed AND b.symbol = x.symbol AND b.bar_time >= x.entry_time
   AND (b.high >= x.up OR b.low <= x.lo)
  GROUP BY 1, 2, 3),
r AS (
  SELECT x.*, b.seq AS exit_seq, b.bar_time AS exit_time, b.high AS exit_high, b.low AS exit_low,
         CAST(CASE WHEN b.high >= x.up THEN b.high ELSE b.low END AS DECIMAL(7,2)) AS close_price
  FROM x LEFT JOIN m USING (feed, symbol, entry_seq)
  LEFT JOIN cur b ON b.feed = x.feed AND b.symbol = x.symbol AND b.seq = m.exit_seq),
j AS (
  SELECT feed, symbol, CAST(row_number() OVER (PARTITION BY feed, symbol ORDER BY entry_seq) AS BIGINT) AS id,
         entry_seq, entry_time, 'buy' AS type, CAST(0.20 AS DECIMAL(3,2)) AS lot_size, open_price, tp_price,
         sl_price, close_price, exit_time, CAST(date_diff('second', entry_time, exit_time) AS BIGINT) AS duration_s,
         CAST(CASE WHEN close_price > open_price THEN abs(open_price - tp_price)
                   ELSE -abs(open_price - sl_price) END AS DECIMAL(7,2)) AS utility_pips,
         exit_seq, exit_high >= up AND exit_low <= lo AS both_touched
  FROM r WHERE exit_seq IS NOT NULL)"""
_TRADES_CTE = CURRENT_BARS_CTE + TRADES_SQL_BODY

BACKTEST_JOURNAL_SQL = "WITH " + _TRADES_CTE + """
SELECT feed, symbol, id, entry_seq, entry_time, type, lot_size, open_price, tp_price, sl_price, close_price,
       exit_time, duration_s, utility_pips FROM j"""

ENTRIES_AT_TIME_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT feed, symbol, CAST(row_number() OVER (PARTITION BY feed, symbol ORDER BY seq) AS BIGINT) AS id,
       seq AS entry_seq, bar_time AS entry_time, CAST(open AS DECIMAL(7,2)) AS open_price
FROM cur WHERE hour(bar_time) = 9 AND minute(bar_time) = 0 AND second(bar_time) = 0"""

TRADE_BARRIERS_SQL = "WITH " + _TRADES_CTE + """
SELECT feed, symbol, entry_seq, entry_time, open_price, tp_price, sl_price, 'buy' AS type,
       CAST(0.20 AS DECIMAL(3,2)) AS lot_size FROM t"""

OPEN_TRADES_SQL = "WITH " + _TRADES_CTE + """
SELECT feed, symbol, entry_seq, entry_time, open_price, tp_price, sl_price FROM r WHERE exit_seq IS NULL"""

BOTH_TOUCHED_TRADES_SQL = "WITH " + _TRADES_CTE + """
SELECT feed, symbol, entry_seq, exit_seq, type, utility_pips FROM j WHERE both_touched"""

BACKTEST_EQUITY_CURVE_SQL = "WITH " + _TRADES_CTE + """
SELECT feed, symbol, id, entry_time, utility_pips,
       CAST(sum(utility_pips) OVER (PARTITION BY feed, symbol ORDER BY id) AS DECIMAL(17,2)) AS equity FROM j"""

OVERNIGHT_TRADES_SQL = "WITH " + _TRADES_CTE + """
SELECT feed, symbol, CAST(count(*) AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE duration_s = 0) AS BIGINT) AS same_bar,
       CAST(count(*) FILTER (WHERE duration_s > 86400) AS BIGINT) AS over_one_day,
       CAST(max(duration_s) AS BIGINT) AS max_duration_s
FROM j GROUP BY feed, symbol"""

# Statistics over trades u in order o per group g (a CTE named s with g..., o, u), one row per key in k.
STATISTICS_SELECT = """
agg AS (
  SELECT {g}, count(*) AS n, count(*) FILTER (WHERE u > 0) AS w, count(*) FILTER (WHERE u < 0) AS l,
         sum(u) FILTER (WHERE u > 0) AS gain, sum(u) FILTER (WHERE u < 0) AS lost, sum(u) AS net,
         max(eq) AS mx, min(eq) AS mn
  FROM (SELECT *, sum(u) OVER (PARTITION BY {g} ORDER BY {o} ROWS UNBOUNDED PRECEDING) AS eq FROM s)
  GROUP BY {g}),
fin AS (
  SELECT k.*, CAST(a.n AS BIGINT) AS total_trades, CAST(coalesce(a.w, 0) AS BIGINT) AS win_trades,
         CAST(coalesce(a.l, 0) AS BIGINT) AS loss_trades, CAST(round(a.gain) AS BIGINT) AS pips_gains,
         CAST(round(abs(a.lost)) AS BIGINT) AS pips_losses, CAST(round(a.net) AS BIGINT) AS pips_utility,
         CAST(round(a.mx) AS BIGINT) AS max_pips_utility, CAST(round(a.mn) AS BIGINT) AS min_pips_utility
  FROM k LEFT JOIN agg a USING ({g})),
out AS (
  SELECT *, CASE WHEN total_trades IS NULL THEN '%'
                 ELSE printf('%d.%02d%%', ((20000 * win_trades + total_trades) // (2 * total_trades)) // 100,
                                          ((20000 * win_trades + total_trades) // (2 * total_trades)) % 100) END AS win_rate,
         CASE WHEN pips_losses > 0 THEN CAST(printf('%d.%02d', ((200 * pips_gains + pips_losses) // (2 * pips_losses)) // 100,
                                                   ((200 * pips_gains + pips_losses) // (2 * pips_losses)) % 100) AS DECIMAL(20,2)) END
           AS profit_factor
  FROM fin)"""

STATISTICS_COLUMNS_SQL = (
    "total_trades, win_trades, loss_trades, pips_gains, pips_losses, pips_utility, win_rate, profit_factor, "
    "max_pips_utility, min_pips_utility"
)

BACKTEST_STATISTICS_SQL = "WITH " + _TRADES_CTE + """,
s AS (SELECT feed, symbol, id, utility_pips AS u FROM j),
k AS (SELECT DISTINCT feed, symbol FROM cur),""" + STATISTICS_SELECT.format(g="feed, symbol", o="id") + """
SELECT feed, symbol, """ + STATISTICS_COLUMNS_SQL + " FROM out"

# Probes: first bar at or after the probe time reaching either price, by a plain theta join.
PROBE_FIRST_TOUCH_SQL = "WITH " + CURRENT_BARS_CTE + """,
p AS (SELECT DISTINCT probe_id, feed, symbol, entry_time, greatest(val1, val2) AS up, least(val1, val2) AS lo
      FROM probes),
m AS (SELECT p.probe_id, min(b.seq) AS close_seq FROM p JOIN cur b
        ON b.feed = p.feed AND b.symbol = p.symbol AND b.bar_time >= p.entry_time AND (b.high >= p.up OR b.low <= p.lo)
      GROUP BY p.probe_id)
SELECT p.probe_id, b.bar_time AS close_time, m.close_seq,
       CAST(CASE WHEN b.high >= p.up THEN b.high ELSE b.low END AS DECIMAL(7,2)) AS close_price,
       CAST(date_diff('second', p.entry_time, b.bar_time) AS BIGINT) AS time_difference_s,
       b.high >= p.up AND b.low <= p.lo AS both_touched
FROM p JOIN m USING (probe_id) JOIN cur b ON b.feed = p.feed AND b.symbol = p.symbol AND b.seq = m.close_seq"""

BACKTEST_BY_WEEKDAY_SQL = "WITH " + _TRADES_CTE + """
SELECT feed, symbol, CAST(isodow(entry_time) AS INT) AS weekday, CAST(count(*) AS BIGINT) AS trades,
       CAST(count(*) FILTER (WHERE utility_pips > 0) AS BIGINT) AS win_trades,
       CAST(round(sum(utility_pips)) AS BIGINT) AS net_pips, avg(duration_s) AS avg_duration_s
FROM j GROUP BY feed, symbol, isodow(entry_time)"""

BACKTEST_BY_YEAR_SQL = "WITH " + _TRADES_CTE + """,
s AS (SELECT feed, symbol, CAST(year(entry_time) AS INT) AS year, entry_seq, utility_pips AS u FROM j),
k AS (SELECT DISTINCT feed, symbol, year FROM s),""" + STATISTICS_SELECT.format(g="feed, symbol, year", o="entry_seq") + """
SELECT feed, symbol, year, """ + STATISTICS_COLUMNS_SQL + " FROM out"

BACKTEST_PORTFOLIO_STATISTICS_SQL = "WITH " + _TRADES_CTE + """,
s AS (SELECT 1 AS grp, entry_time, feed, symbol, entry_seq, utility_pips AS u FROM j),
k AS (SELECT 1 AS grp),""" + STATISTICS_SELECT.format(g="grp", o="entry_time, feed, symbol, entry_seq") + """
SELECT """ + STATISTICS_COLUMNS_SQL + " FROM out"

CONCURRENT_TRADES_SQL = "WITH " + _TRADES_CTE + """
SELECT a.feed, a.symbol, a.entry_seq, a.entry_time, CAST(count(*) AS BIGINT) AS open_at_entry
FROM r a JOIN r b ON a.feed = b.feed AND a.symbol = b.symbol AND b.entry_time <= a.entry_time
 AND (b.exit_time IS NULL OR b.exit_time >= a.entry_time)
GROUP BY a.feed, a.symbol, a.entry_seq, a.entry_time"""

PROBE_UNRESOLVED_SQL = "WITH " + CURRENT_BARS_CTE + """,
p AS (SELECT DISTINCT probe_id, feed, symbol, entry_time, greatest(val1, val2) AS up, least(val1, val2) AS lo
      FROM probes),
m AS (SELECT DISTINCT p.probe_id FROM p JOIN cur b
        ON b.feed = p.feed AND b.symbol = p.symbol AND b.bar_time >= p.entry_time AND (b.high >= p.up OR b.low <= p.lo)),
u AS (SELECT * FROM p WHERE probe_id NOT IN (SELECT probe_id FROM m)),
s AS (SELECT DISTINCT feed, symbol FROM cur)
SELECT u.probe_id,
       CASE WHEN s.feed IS NULL THEN 'no_series' WHEN count(b.seq) = 0 THEN 'after_end' ELSE 'not_reached' END AS reason,
       CAST(count(b.seq) AS BIGINT) AS bars_after
FROM u LEFT JOIN s ON s.feed = u.feed AND s.symbol = u.symbol
LEFT JOIN cur b ON b.feed = u.feed AND b.symbol = u.symbol AND b.bar_time >= u.entry_time
GROUP BY u.probe_id, s.feed"""

# Trades of every valid strategy (arguments set, side exactly buy or sell), by a plain theta join.
SWEEP_TRADES_CTE = CURRENT_BARS_CTE + """,
vs AS (SELECT * FROM strategies
       WHERE start_hour IS NOT NULL AND start_minute IS NOT NULL AND take_profit IS NOT NULL
         AND stop_loss IS NOT NULL AND lot_size IS NOT NULL AND type_order IN ('buy', 'sell')),
e AS (SELECT vs.strategy_id, c.feed, c.symbol, c.seq AS entry_seq, c.bar_time AS entry_time,
             CAST(c.open AS DECIMAL(7,2)) AS open_price, vs.type_order AS type, vs.lot_size, vs.take_profit, vs.stop_loss
      FROM cur c JOIN vs ON hour(c.bar_time) = vs.start_hour AND minute(c.bar_time) = vs.start_minute
       AND second(c.bar_time) = 0),
t AS (SELECT *,
        CAST(CASE WHEN type = 'buy' THEN open_price + take_profit ELSE open_price - take_profit END AS DECIMAL(7,2)) AS tp_price,
        CAST(CASE WHEN type = 'buy' THEN open_price - stop_loss ELSE open_price + stop_loss END AS DECIMAL(7,2)) AS sl_price
      FROM e),
x AS (SELECT *, greatest(tp_price, sl_price) AS up, least(tp_price, sl_price) AS lo FROM t),
m AS (SELECT x.strategy_id, x.feed, x.symbol, x.entry_seq, min(b.seq) AS exit_seq
      FROM x JOIN cur b ON b.feed = x.feed AND b.symbol = x.symbol AND b.bar_time >= x.entry_time
       AND (b.high >= x.up OR b.low <= x.lo)
      GROUP BY 1, 2, 3, 4),
r AS (SELECT x.*, b.bar_time AS exit_time,
             CAST(CASE WHEN b.high >= x.up THEN b.high ELSE b.low END AS DECIMAL(7,2)) AS close_price
      FROM x JOIN m USING (strategy_id, feed, symbol, entry_seq)
      JOIN cur b ON b.feed = x.feed AND b.symbol = x.symbol AND b.seq = m.exit_seq),
j AS (SELECT strategy_id, feed, symbol,
             CAST(row_number() OVER (PARTITION BY strategy_id, feed, symbol ORDER BY entry_seq) AS BIGINT) AS id,
             entry_seq, entry_time, type, lot_size, open_price, tp_price, sl_price, close_price, exit_time,
             CAST(date_diff('second', entry_time, exit_time) AS BIGINT) AS duration_s,
             CAST(CASE WHEN (type = 'buy' AND close_price > open_price) OR (type = 'sell' AND close_price < open_price)
                       THEN abs(open_price - tp_price) ELSE -abs(open_price - sl_price) END AS DECIMAL(7,2)) AS utility_pips
      FROM r)"""

SINGLE_PROBE_FIRST_TOUCH_SQL = "WITH " + CURRENT_BARS_CTE + """,
p AS (SELECT DISTINCT probe_id, feed, symbol, entry_time, greatest(val1, val2) AS up, least(val1, val2) AS lo
      FROM probes WHERE probe_id = (SELECT min(probe_id) FROM probes)),
m AS (SELECT p.probe_id, min(b.seq) AS close_seq FROM p JOIN cur b
        ON b.feed = p.feed AND b.symbol = p.symbol AND b.bar_time >= p.entry_time AND (b.high >= p.up OR b.low <= p.lo)
      GROUP BY p.probe_id)
SELECT b.bar_time AS close_time,
       CAST(CASE WHEN b.high >= p.up THEN b.high ELSE b.low END AS DECIMAL(7,2)) AS close_price,
       CAST(date_diff('second', p.entry_time, b.bar_time) AS BIGINT) AS time_difference_s
FROM p JOIN m USING (probe_id) JOIN cur b ON b.feed = p.feed AND b.symbol = p.symbol AND b.seq = m.close_seq"""

DRAWDOWN_REPORT_SQL = "WITH " + _TRADES_CTE + """,
q AS (SELECT feed, symbol, id, entry_time,
             CAST(sum(utility_pips) OVER (PARTITION BY feed, symbol ORDER BY id) AS DECIMAL(17,2)) AS equity FROM j),
pk AS (SELECT *, greatest(max(equity) OVER (PARTITION BY feed, symbol ORDER BY id), 0) AS peak FROM q),
d AS (SELECT *, CAST(peak - equity AS DECIMAL(17,2)) AS dd FROM pk),
w AS (SELECT *, row_number() OVER (PARTITION BY feed, symbol ORDER BY dd DESC, id) AS rn,
             count(*) OVER (PARTITION BY feed, symbol) AS n FROM d)
SELECT feed, symbol, CAST(n AS BIGINT) AS trades, dd AS max_drawdown, CAST(peak AS DECIMAL(17,2)) AS peak_equity,
       id AS trough_id, entry_time AS trough_time
FROM w WHERE rn = 1"""

TRADE_EXCURSIONS_SQL = "WITH " + CURRENT_BARS_CTE + TRADES_SQL_BODY + """
SELECT j.feed, j.symbol, j.entry_seq, j.id, j.utility_pips, CAST(count(*) AS BIGINT) AS bars,
       CAST(max(b.high) - j.open_price AS DECIMAL(7,2)) AS favourable_pips,
       CAST(j.open_price - min(b.low) AS DECIMAL(7,2)) AS adverse_pips
FROM j JOIN cur b ON b.feed = j.feed AND b.symbol = j.symbol AND b.bar_time >= j.entry_time AND b.seq <= j.exit_seq
GROUP BY j.feed, j.symbol, j.entry_seq, j.id, j.utility_pips, j.open_price"""
