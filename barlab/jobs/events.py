"""Backtests on hourly bars built from the shared ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs.backtests import TRADES_SQL_BODY, STATISTICS_COLUMNS_SQL, STATISTICS_SELECT
from barlab.operators.entries import entry_chunk
from barlab.operators.journal import journal_statistics
from barlab.plans import backtest as bt
from barlab.plans.backtest import DEFAULT_STRATEGY, Strategy
from barlab.plans.events import event_hourly_bars as build_bars
from barlab.session import materialize
from barlab.sources.tables import read_table


def event_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars per event type."""
    return build_bars(read_table(spark, tables_dir, "events"))


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event bars materialized once for the branches of a backtest."""
    return materialize(event_hourly_bars(spark, tables_dir).drop("events"), "event-bars")


def event_backtest_journal(spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Journal of one strategy on the event bars."""
    return bt.backtest_journal(_bars(spark, tables_dir), strategy)


def event_backtest_statistics(
    spark: SparkSession, tables_dir: str, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Statistics per event type with at least one bar."""
    bars = _bars(spark, tables_dir)
    journal = bt.backtest_journal(bars, strategy)
    stats = journal_statistics(journal, ["feed", "symbol"], ["id"], entry_chunk(), groups=bt.series_of(bars))
    return stats.drop("feed")


# Expected-result SQL (DuckDB, tables as views) for event bars and the default strategy on them.
_EVENT_BARS_CTE = """
ev AS (SELECT event_type AS symbol, date_trunc('hour', ts) AS bar_time, CAST(value AS DECIMAL(6,2)) AS p, ts, event_id
       FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL),
cur AS (SELECT 'events' AS feed, symbol,
               CAST(date_diff('hour', TIMESTAMP '1970-01-01 00:00:00', bar_time) AS BIGINT) AS seq, bar_time,
               arg_min_null(p, (ts, event_id)) AS open, max(p) AS high, min(p) AS low, arg_max_null(p, (ts, event_id)) AS close,
               CAST(count(*) AS BIGINT) AS events
        FROM ev GROUP BY symbol, bar_time)"""

EVENT_HOURLY_BARS_SQL = "WITH " + _EVENT_BARS_CTE + """
SELECT feed, symbol, seq, bar_time, open, high, low, close, events FROM cur"""

EVENT_BACKTEST_STATISTICS_SQL = "WITH " + _EVENT_BARS_CTE + TRADES_SQL_BODY + """,
s AS (SELECT feed, symbol, id, utility_pips AS u FROM j),
k AS (SELECT DISTINCT feed, symbol FROM cur),""" + STATISTICS_SELECT.format(g="feed, symbol", o="id") + """
SELECT symbol, """ + STATISTICS_COLUMNS_SQL + " FROM out"

EVENT_BACKTEST_JOURNAL_SQL = "WITH " + _EVENT_BARS_CTE + TRADES_SQL_BODY + """
SELECT feed, symbol, id, entry_seq, entry_time, type, lot_size, open_price, tp_price, sl_price, close_price,
       exit_time, duration_s, utility_pips FROM j"""
