"""Backtest rules on small bar series built in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from barlab.operators.entries import entry_chunk
from barlab.operators.journal import journal_statistics
from barlab.plans import backtest as bt
from barlab.plans.backtest import Strategy

BAR_SCHEMA = (
    "feed string, symbol string, seq bigint, bar_time timestamp_ntz, "
    "open decimal(6,2), high decimal(6,2), low decimal(6,2), close decimal(6,2)"
)

# Made-up bars for the test. Ten bars over a week: exact touches, an exit on the entry bar, a bar reaching
# both barriers, an overnight gap, a day without a 09:00 bar and an open trade.
CORE = [
    ("2023-01-09 08:59", "1800.00", "1815.00", "1790.00", "1800.00"),
    ("2023-01-09 09:00", "1800.00", "1802.00", "1799.00", "1801.00"),
    ("2023-01-09 09:01", "1801.00", "1810.00", "1800.50", "1809.00"),
    ("2023-01-10 09:00", "1820.00", "1821.00", "1814.50", "1815.00"),
    ("2023-01-10 09:01", "1815.00", "1816.00", "1809.00", "1810.00"),
    ("2023-01-11 09:00", "1830.00", "1831.00", "1829.00", "1830.00"),
    ("2023-01-11 09:01", "1830.00", "1842.00", "1818.00", "1825.00"),
    ("2023-01-12 09:00", "1840.00", "1841.00", "1839.00", "1840.00"),
    ("2023-01-13 09:01", "1828.00", "1829.00", "1826.00", "1827.00"),
    ("2023-01-16 09:00", "1850.00", "1851.00", "1849.00", "1850.00"),
]


def bars_of(spark, rows, feed="f1", symbol="XAU"):
    data = [
        (feed, symbol, i + 1, dt.datetime.fromisoformat(t), D(o), D(h), D(lo), D(c))
        for i, (t, o, h, lo, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, BAR_SCHEMA)


def journal_rows(df):
    return [
        (r.id, str(r.exit_time), r.close_price, r.duration_s, r.utility_pips)
        for r in df.orderBy("id").collect()
    ]


def test_buy_journal(spark):
    journal = bt.backtest_journal(bars_of(spark, CORE), Strategy(9, 0, "buy", 10, 5, "0.2"))
    assert journal_rows(journal) == [
        (1, "2023-01-09 09:01:00", D("1810.00"), 60, D("10.00")),
        (2, "2023-01-10 09:00:00", D("1814.50"), 0, D("-5.00")),
        (3, "2023-01-11 09:01:00", D("1842.00"), 60, D("10.00")),
        (4, "2023-01-13 09:01:00", D("1826.00"), 86460, D("-5.00")),
    ]


def test_sell_journal(spark):
    journal = bt.backtest_journal(bars_of(spark, CORE), Strategy(9, 0, "sell", 10, 5, "0.2"))
    assert journal_rows(journal) == [
        (1, "2023-01-09 09:01:00", D("1810.00"), 60, D("-5.00")),
        (2, "2023-01-10 09:01:00", D("1809.00"), 60, D("10.00")),
        (3, "2023-01-11 09:01:00", D("1842.00"), 60, D("-5.00")),
        (4, "2023-01-13 09:01:00", D("1826.00"), 86460, D("10.00")),
    ]


def test_open_trade_is_left_out_and_listed(spark):
    bars = bars_of(spark, CORE)
    opened = bt.open_trades(bars, Strategy(9, 0, "buy", 10, 5, "0.2")).collect()
    assert [str(r.entry_time) for r in opened] == ["2023-01-16 09:00:00"]


def test_open_trade_before_closed_one_keeps_pairing(spark):
    # Made-up bars for the test.
    rows = [
        ("2023-01-09 09:00", "1800.00", "1801.00", "1799.00", "1800.00"),
        ("2023-01-10 09:00", "1808.00", "1809.00", "1807.00", "1807.00"),
        ("2023-01-10 09:01", "1807.00", "1807.00", "1802.00", "1803.00"),
    ]
    journal = bt.backtest_journal(bars_of(spark, rows), Strategy(9, 0, "buy", 10, 5, "0.2")).collect()
    assert [(r.id, str(r.entry_time), r.close_price, r.utility_pips) for r in journal] == [
        (1, "2023-01-10 09:00:00", D("1802.00"), D("-5.00"))
    ]


def test_statistics_of_core_series(spark):
    bars = bars_of(spark, CORE)
    buy = bt.backtest_statistics(bars, Strategy(9, 0, "buy", 10, 5, "0.2")).collect()[0]
    sell = bt.backtest_statistics(bars, Strategy(9, 0, "sell", 10, 5, "0.2")).collect()[0]
    assert tuple(buy)[2:] == (4, 2, 2, 20, 10, 10, "50.00%", D("2.00"), 15, 5)
    assert tuple(sell)[2:] == (4, 2, 2, 20, 10, 10, "50.00%", D("2.00"), 10, -5)


@pytest.mark.parametrize(
    "results,expected",
    [
        ([10, 10], (2, 2, 0, 20, None, 20, "100.00%", None, 20, 10)),
        ([-5, -5], (2, 0, 2, None, 10, -10, "0.00%", None, -5, -10)),
        ([10, 0, -5], (3, 1, 1, 10, 5, 5, "33.33%", D("2.00"), 10, 5)),
        ([10] + [-5] * 31, (32, 1, 31, 10, 155, -145, "3.13%", D("0.06"), 10, -145)),
        ([], (None, 0, 0, None, None, None, "%", None, None, None)),
    ],
)
def test_statistics_rules(spark, results, expected):
    rows = [("f1", "XAU", i + 1, i + 1, D(u)) for i, u in enumerate(results)]
    journal = spark.createDataFrame(rows, "feed string, symbol string, id bigint, entry_seq bigint, utility_pips decimal(7,2)")
    groups = spark.createDataFrame([("f1", "XAU")], "feed string, symbol string")
    stats = journal_statistics(journal, ["feed", "symbol"], ["id"], entry_chunk(), groups=groups).collect()
    assert tuple(stats[0])[2:] == expected


def test_lot_size_changes_no_result(spark):
    bars = bars_of(spark, CORE)
    small = bt.backtest_statistics(bars, Strategy(9, 0, "buy", 10, 5, "0.01")).collect()
    large = bt.backtest_statistics(bars, Strategy(9, 0, "buy", 10, 5, "9.99")).collect()
    assert small == large


def test_buy_and_mirrored_sell_share_exits(spark):
    bars = bars_of(spark, CORE)
    buy = bt.backtest_journal(bars, Strategy(9, 0, "buy", 10, 5, "1")).orderBy("id").collect()
    sell = bt.backtest_journal(bars, Strategy(9, 0, "sell", 5, 10, "1")).orderBy("id").collect()
    assert [r.exit_time for r in buy] == [r.exit_time for r in sell]


@pytest.mark.parametrize("side", ["Buy", " buy", "hold", None])
def test_bad_side_is_rejected_before_running(spark, side):
    with pytest.raises(ValueError):
        bt.backtest_journal(bars_of(spark, CORE), Strategy(9, 0, side, 10, 5, "0.2"))


def test_plan_has_no_python_udf(spark):
    journal = bt.backtest_journal(bars_of(spark, CORE), Strategy(9, 0, "buy", 10, 5, "0.2"))
    plan = journal._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_same_result_in_new_york_session_zone(spark):
    bars = bars_of(spark, CORE)
    before = journal_rows(bt.backtest_journal(bars, Strategy(9, 0, "buy", 10, 5, "0.2")))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = journal_rows(bt.backtest_journal(bars, Strategy(9, 0, "buy", 10, 5, "0.2")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_drawdown_from_running_peak(spark):
    bars = bars_of(spark, CORE)
    buy = bt.drawdown_report(bars, Strategy(9, 0, "buy", 10, 5, "0.2")).collect()[0]
    sell = bt.drawdown_report(bars, Strategy(9, 0, "sell", 10, 5, "0.2")).collect()[0]
    assert (buy.trades, buy.max_drawdown, buy.peak_equity, buy.trough_id) == (4, D("5.00"), D("10.00"), 2)
    assert (sell.trades, sell.max_drawdown, sell.peak_equity, sell.trough_id) == (4, D("5.00"), D("0.00"), 1)
