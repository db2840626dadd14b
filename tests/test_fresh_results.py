"""Results follow their input, and results of earlier runs stay readable."""

from __future__ import annotations

from pyspark.sql import functions as F

from barlab.jobs import backtests, bars, sql, sweeps
from barlab.operators.records import consistency_violations
from barlab.plans.backtest import Strategy
from barlab.sources.bar_store import STORE_COLUMNS, merge_into_store
from barlab.sources.tables import read_table
from barlab.streaming.candles import load_incrementally
from tests.conftest import data_dir


def _copy(spark, source, to, keep):
    read_table(spark, source, "minute_bars").where(keep).write.mode("overwrite").parquet(f"{to}/minute_bars.parquet")


def test_time_range_follows_the_table(spark, tmp_path):
    source, tables = data_dir("sf0.001"), str(tmp_path)
    day = ("GLX/USD", "2022-03-01 00:00:00", "2022-03-31 23:59:59")
    _copy(spark, source, tables, F.col("bar_time") < F.lit("2022-03-10").cast("timestamp_ntz"))
    before = bars.bars_between(spark, tables, *day).count()
    _copy(spark, source, tables, F.lit(True))
    after = bars.bars_between(spark, tables, *day)
    outside = after.where((F.month("bar_time") != 3) | (F.col("symbol") != "GLX/USD")).count()
    assert outside == 0 and after.count() >= before
    assert after.count() == bars.bars_between(spark, source, *day).count()


def test_sweep_follows_changed_bars(spark, tmp_path):
    source, tables = data_dir("sf0.001"), str(tmp_path)
    read_table(spark, source, "strategies").orderBy("strategy_id").limit(5).write.parquet(f"{tables}/strategies.parquet")
    _copy(spark, source, tables, F.col("seq") < 200)
    sweeps.strategy_sweep_statistics(spark, tables).collect()
    _copy(spark, source, tables, F.lit(True))
    changed = sweeps.strategy_sweep_journal(spark, tables)
    fresh = sweeps.sweep.sweep_journal(backtests.bars(spark, tables), read_table(spark, tables, "strategies"))
    assert changed.count() == fresh.count()


def test_two_journals_can_be_read(spark):
    tables = data_dir("sf0.001")
    first = backtests.backtest_journal(spark, tables)
    second = backtests.backtest_journal(spark, tables, Strategy(10, 0, "sell", 10, 5, "0.20"))
    assert {r.type for r in first.select("type").distinct().collect()} <= {"buy"}
    assert {r.type for r in second.select("type").distinct().collect()} <= {"sell"}
    assert spark.table("journal").count() == second.count()


def test_views_answer_sql(spark):
    tables = data_dir("sf0.001")
    assert sql.journal_sql_views(spark, tables).count() == backtests.backtest_statistics(spark, tables).count()


def test_store_takes_an_empty_delivery(spark, tmp_path):
    empty = read_table(spark, data_dir("sf0.001"), "minute_bars").limit(0)
    assert merge_into_store(spark, empty, str(tmp_path / "store")).select(*STORE_COLUMNS).count() == 0
    assert merge_into_store(spark, empty, str(tmp_path / "store")).count() == 0


def test_unknown_distances_flag_no_trade(spark):
    # Made up for the test: a trade whose strategy has no stop loss.
    trade = read_table(spark, data_dir("sf0.001"), "trade_records").limit(1).withColumn("tp_price", F.lit(1).cast("decimal(7,2)"))
    args = trade.select("strategy_id", F.lit(10).alias("take_profit"), F.lit(None).cast("int").alias("stop_loss"))
    assert consistency_violations(trade, args).where("rule = 'bad_barriers'").count() == 0


def test_heatmap_adds_up_to_the_minute_scan(spark):
    tables = data_dir("sf0.001")
    scan = sweeps.entry_minute_scan(spark, tables)
    heat = sweeps.entry_time_heatmap(spark, tables).groupBy("hour", "minute").agg(
        *[F.sum(c).alias(c) for c in ("entries", "closed", "win_trades", "net_pips")])
    assert sorted(map(tuple, heat.select(scan.columns).collect())) == sorted(map(tuple, scan.collect()))
