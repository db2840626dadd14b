"""Jobs over recorded trade journals (``trade_records``) and their strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs.backtests import STATISTICS_COLUMNS_SQL, STATISTICS_SELECT
from barlab.operators import records as rec
from barlab.session import write_table
from barlab.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_records")


def journal_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trade rows with the strategy's closed-trade number, written as ``clean_journal``."""
    return write_table(rec.dedup_journal(_records(spark, tables_dir)), "clean_journal")


def trade_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed trades numbered per strategy in trade order."""
    numbered = rec.number_closed(rec.distinct_trades(_records(spark, tables_dir)))
    return numbered.select("trade_id", "strategy_id", "id")


def equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each strategy's recorded results."""
    return rec.records_equity_curve(_records(spark, tables_dir))


def journal_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every strategy's recorded journal, written as ``journal_statistics``."""
    strategies = read_table(spark, tables_dir, "strategies")
    return write_table(rec.records_statistics(_records(spark, tables_dir), strategies), "journal_statistics")


def journal_statistics_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per strategy and symbol from the recorded trades."""
    return rec.records_statistics(_records(spark, tables_dir), by_symbol=True)


def trade_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each strategy's recorded trades stay open."""
    return rec.duration_summary(_records(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles of closed recorded trades per symbol."""
    return rec.duration_quantiles(_records(spark, tables_dir))


def journal_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken journal rule of every distinct recorded trade."""
    strategies = read_table(spark, tables_dir, "strategies")
    return rec.consistency_violations(_records(spark, tables_dir), strategies)


# Expected-result SQL (DuckDB, tables as views).
_TRADES_CTE = """
tr AS (SELECT DISTINCT * FROM trade_records),
cl AS (SELECT *, CAST(row_number() OVER (PARTITION BY strategy_id ORDER BY entry_time, trade_id) AS BIGINT) AS id
       FROM tr WHERE utility_pips IS NOT NULL)"""

TRADE_NUMBERING_SQL = "WITH " + _TRADES_CTE + " SELECT trade_id, strategy_id, id FROM cl"

EQUITY_CURVE_SQL = "WITH " + _TRADES_CTE + """
SELECT strategy_id, id, trade_id, entry_time, utility_pips,
       CAST(sum(utility_pips) OVER (PARTITION BY strategy_id ORDER BY id) AS DECIMAL(17,2)) AS equity FROM cl"""

JOURNAL_DEDUP_SQL = "WITH " + _TRADES_CTE + """
SELECT tr.*, cl.id FROM tr LEFT JOIN cl USING (trade_id)"""

TRADE_DURATION_SUMMARY_SQL = "WITH " + _TRADES_CTE + """,
d AS (SELECT strategy_id, utility_pips IS NOT NULL AS done, date_diff('second', entry_time, exit_time) AS s FROM tr)
SELECT strategy_id, CAST(count(*) FILTER (WHERE done) AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE done AND s = 0) AS BIGINT) AS same_minute,
       CAST(min(s) FILTER (WHERE done) AS BIGINT) AS min_s, CAST(max(s) FILTER (WHERE done) AS BIGINT) AS max_s,
       avg(s) FILTER (WHERE done) AS avg_s, CAST(count(*) FILTER (WHERE NOT done) AS BIGINT) AS open_trades
FROM d GROUP BY strategy_id HAVING count(*) FILTER (WHERE done) > 0"""

JOURNAL_STATISTICS_SQL = "WITH " + _TRADES_CTE + """,
s AS (SELECT strategy_id, id, utility_pips AS u FROM cl),
k AS (SELECT strategy_id FROM strategies),""" + STATISTICS_SELECT.format(g="strategy_id", o="id") + """
SELECT strategy_id, """ + STATISTICS_COLUMNS_SQL + " FROM out"

JOURNAL_CONSISTENCY_CHECK_SQL = """
WITH tr AS (SELECT DISTINCT * FROM trade_records),
t AS (SELECT tr.*, s.take_profit, s.stop_loss FROM tr LEFT JOIN strategies s USING (strategy_id)),
e AS (SELECT *, CASE WHEN (type = 'buy' AND close_price > open_price) OR (type = 'sell' AND close_price < open_price)
                     THEN abs(open_price - tp_price) ELSE -abs(open_price - sl_price) END AS want FROM t)
SELECT trade_id, strategy_id, 'bad_side' AS rule FROM e WHERE type IS NULL OR type NOT IN ('buy', 'sell')
UNION ALL SELECT trade_id, strategy_id, 'partial_close' FROM e
  WHERE NOT ((close_price IS NULL AND exit_time IS NULL AND utility_pips IS NULL)
          OR (close_price IS NOT NULL AND exit_time IS NOT NULL AND utility_pips IS NOT NULL))
UNION ALL SELECT trade_id, strategy_id, 'exit_before_entry' FROM e WHERE exit_time < entry_time
UNION ALL SELECT trade_id, strategy_id, 'bad_barriers' FROM e
  WHERE (type = 'buy' AND (tp_price <> open_price + take_profit OR sl_price <> open_price - stop_loss))
     OR (type = 'sell' AND (tp_price <> open_price - take_profit OR sl_price <> open_price + stop_loss))
UNION ALL SELECT trade_id, strategy_id, 'bad_result' FROM e WHERE utility_pips IS NOT NULL AND utility_pips <> want"""

JOURNAL_STATISTICS_BY_SYMBOL_SQL = "WITH " + _TRADES_CTE + """,
s AS (SELECT strategy_id, symbol, entry_time, trade_id, utility_pips AS u FROM cl),
k AS (SELECT DISTINCT strategy_id, symbol FROM tr),""" + STATISTICS_SELECT.format(
    g="strategy_id, symbol", o="entry_time, trade_id"
) + """
SELECT strategy_id, symbol, """ + STATISTICS_COLUMNS_SQL + " FROM out"
