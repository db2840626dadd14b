"""Jobs that compare backtests with recorded trades, with earlier versions of the bars and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.jobs.backtests import SWEEP_TRADES_CTE, bars
from barlab.plans import comparison, sweep
from barlab.sources.tables import read_table


def backtest_revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of every valid strategy that came out differently because vendors later revised bars."""
    return comparison.revision_impact(read_table(spark, tables_dir, "minute_bars"), read_table(spark, tables_dir, "strategies"))


def journal_vs_backtest_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The desk's closed trades beside those that a fresh backtest of the same strategies gives, trade by trade."""
    recorded = read_table(spark, tables_dir, "live_trades").where(F.col("utility_pips").isNotNull()).distinct()
    return comparison.recorded_vs_backtest(recorded, read_table(spark, tables_dir, "strategies"), bars(spark, tables_dir))


def strategy_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the daily results of every two valid strategies move, to combine strategies that don't lose together."""
    resolved = sweep.sweep_resolved(bars(spark, tables_dir), read_table(spark, tables_dir, "strategies"))
    return comparison.strategy_correlation(resolved.where(F.col("exit_seq").isNotNull()))


# Expected-result SQL (DuckDB, tables as views).
_FIRST_TRADES_CTE = SWEEP_TRADES_CTE.replace("ORDER BY ingested_at DESC", "ORDER BY ingested_at")

BACKTEST_REVISION_IMPACT_SQL = f"""
SELECT strategy_id, feed, symbol, entry_seq, coalesce(l.entry_time, f.entry_time) AS entry_time,
       f.open_price AS first_open_price, l.open_price AS final_open_price,
       f.exit_time AS first_exit_time, l.exit_time AS final_exit_time,
       f.close_price AS first_close_price, l.close_price AS final_close_price,
       f.utility_pips AS first_utility_pips, l.utility_pips AS final_utility_pips,
       CAST(coalesce(l.utility_pips, 0) - coalesce(f.utility_pips, 0) AS DECIMAL(8,2)) AS pips_change
FROM (WITH {_FIRST_TRADES_CTE} SELECT * FROM j) f
FULL JOIN (WITH {SWEEP_TRADES_CTE} SELECT * FROM j) l USING (strategy_id, feed, symbol, entry_seq)
WHERE f.open_price IS DISTINCT FROM l.open_price OR f.exit_time IS DISTINCT FROM l.exit_time
   OR f.close_price IS DISTINCT FROM l.close_price OR f.utility_pips IS DISTINCT FROM l.utility_pips"""

JOURNAL_VS_BACKTEST_DIFF_SQL = "WITH " + SWEEP_TRADES_CTE + """,
lt AS (SELECT DISTINCT * FROM live_trades WHERE utility_pips IS NOT NULL),
a AS (SELECT *, CAST(row_number() OVER (PARTITION BY strategy_id, feed, symbol, entry_time ORDER BY trade_id) AS INT) AS nth FROM lt),
b AS (SELECT *, CAST(row_number() OVER (PARTITION BY strategy_id, feed, symbol, entry_time ORDER BY entry_seq) AS INT) AS nth
      FROM j SEMI JOIN lt USING (strategy_id, feed, symbol))
SELECT strategy_id, feed, symbol, entry_time, nth,
       CASE WHEN b.entry_seq IS NULL THEN 'only_recorded' WHEN a.trade_id IS NULL THEN 'only_backtest'
            WHEN a.open_price = b.open_price AND a.exit_time IS NOT DISTINCT FROM b.exit_time AND a.utility_pips = b.utility_pips
              THEN 'same' ELSE 'differs' END AS status,
       a.trade_id, b.entry_seq, a.open_price AS recorded_open_price, b.open_price AS backtest_open_price,
       a.exit_time AS recorded_exit_time, b.exit_time AS backtest_exit_time,
       a.utility_pips AS recorded_utility_pips, b.utility_pips AS backtest_utility_pips,
       CAST(coalesce(a.utility_pips, 0) - coalesce(b.utility_pips, 0) AS DECIMAL(8,2)) AS pips_diff
FROM a FULL JOIN b USING (strategy_id, feed, symbol, entry_time, nth)"""

STRATEGY_CORRELATION_SQL = "WITH " + SWEEP_TRADES_CTE + """,
d AS (SELECT strategy_id, CAST(exit_time AS DATE) AS day, sum(utility_pips) AS u FROM j GROUP BY 1, 2),
s AS (SELECT DISTINCT strategy_id FROM d),
g AS (SELECT s.strategy_id, t.day, CAST(coalesce(d.u, 0) AS DOUBLE) AS u
      FROM s CROSS JOIN (SELECT DISTINCT day FROM d) t LEFT JOIN d ON d.strategy_id = s.strategy_id AND d.day = t.day)
SELECT a.strategy_id AS strategy_a, b.strategy_id AS strategy_b,
       CASE WHEN min(a.u) < max(a.u) AND min(b.u) < max(b.u) THEN round(corr(a.u, b.u), 6) END AS correlation,
       CAST(count(*) FILTER (WHERE a.u < 0 AND b.u < 0) AS BIGINT) AS both_lost
FROM g a JOIN g b ON a.day = b.day AND a.strategy_id < b.strategy_id GROUP BY 1, 2"""
