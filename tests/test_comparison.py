"""Comparisons of backtests on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest

from barlab.plans import comparison

DAY = dt.datetime(2023, 3, 6)
STRATEGIES = "strategy_id bigint, start_hour int, start_minute int, type_order string, take_profit int, stop_loss int, lot_size decimal(3,2)"
BARS = "feed string, symbol string, seq bigint, bar_time timestamp_ntz, open decimal(6,2), high decimal(6,2), low decimal(6,2)"
TRADES = ("trade_id bigint, strategy_id bigint, feed string, symbol string, entry_time timestamp_ntz, open_price decimal(7,2), "
          "exit_time timestamp_ntz, utility_pips decimal(7,2)")


def _bars(first: list[tuple[int, int, int, int]]) -> list[tuple]:
    """Bars of one series from (hour, minute, high, low); all open at 100."""
    return [("f", "S", i + 1, DAY.replace(hour=h, minute=m), D(100), D(hi), D(lo)) for i, (h, m, hi, lo) in enumerate(first)]


def test_every_status_of_recorded_trades(spark):
    """Two bars share 01:30, as in the repeated hour of autumn, so the backtest enters twice at one time."""
    bars = spark.createDataFrame(_bars([(1, 30, 101, 99), (1, 30, 101, 99), (1, 31, 111, 100), (9, 0, 100, 100)]), BARS)
    strategies = spark.createDataFrame([(1, 1, 30, "buy", 10, 5, D("0.1")), (2, 9, 0, "buy", 10, 5, D("0.1")), (3, 1, 30, None, 1, 1, D(1))], STRATEGIES)
    at, end = DAY.replace(hour=1, minute=30), DAY.replace(hour=1, minute=31)
    recorded = spark.createDataFrame([
        (10, 1, "f", "S", at, D(100), end, D(10)), (11, 1, "f", "S", at, D(100), None, D(10)), (12, 1, "f", "S", at, D(100), end, D(10)),
        (20, 2, "f", "S", DAY.replace(hour=9), D(100), end, D(-5)), (30, 3, "f", "S", at, D(100), end, D(1)),
    ], TRADES)
    found = comparison.recorded_vs_backtest(recorded, strategies, bars).collect()
    assert {(r.strategy_id, r.nth): (r.status, r.trade_id, r.entry_seq, r.pips_diff) for r in found} == {
        (1, 1): ("same", 10, 1, 0), (1, 2): ("differs", 11, 2, 0), (1, 3): ("only_recorded", 12, None, 10),
        (2, 1): ("only_recorded", 20, None, -5), (3, 1): ("only_recorded", 30, None, 1),
    }
    one = comparison.recorded_vs_backtest(recorded.where("trade_id = 10"), strategies, bars).collect()
    assert sorted(r.status for r in one) == ["only_backtest", "same"]


def test_revised_bars_change_entries_exits_and_open_trades(spark):
    strategies = spark.createDataFrame([(1, 1, 0, "buy", 10, 5, D("0.1"))], STRATEGIES)
    early, late = (dt.datetime(2023, 3, d, tzinfo=dt.timezone.utc) for d in (7, 8))
    bars = _bars([(1, 0, 101, 99), (1, 1, 111, 99), (1, 2, 101, 99), (1, 3, 101, 94)])
    revised = [(*bars[1][:5], D(102), D(99))]  # the winning bar was an error: the trade is lost two minutes later
    rows = [(*b, early) for b in bars] + [(*b, late) for b in revised]
    found = comparison.revision_impact(spark.createDataFrame(rows, BARS + ", ingested_at timestamp"), strategies).collect()
    assert [(r.entry_seq, r.first_utility_pips, r.final_utility_pips, r.pips_change) for r in found] == [(1, 10, -5, -15)]
    assert comparison.revision_impact(spark.createDataFrame(rows[:4], BARS + ", ingested_at timestamp"), strategies).count() == 0


@pytest.mark.parametrize("block", [2, 256])
def test_correlation_equals_dense_results(spark, block):
    """Seven strategies over twelve days with gaps; one has equal results every day, one a single trade."""
    rng = np.random.default_rng(1)
    dense = np.round(rng.normal(0, 9, (12, 7)), 0) * (rng.random((12, 7)) < 0.6)
    dense[:, 5], dense[:, 6] = 4, 0
    dense[3, 6] = -2
    rows = [(i, DAY + dt.timedelta(days=d), D(int(dense[d, i]))) for d in range(12) for i in range(7) if dense[d, i]]
    journal = spark.createDataFrame(rows, "strategy_id bigint, exit_time timestamp_ntz, utility_pips decimal(7,2)")
    got = {(r.strategy_a, r.strategy_b): (r.correlation, r.both_lost) for r in comparison.strategy_correlation(journal, block).collect()}
    assert len(got) == 21
    for (a, b), (correlation, lost) in got.items():
        assert lost == ((dense[:, a] < 0) & (dense[:, b] < 0)).sum()
        want = None if 5 in (a, b) else round(np.corrcoef(dense[:, a], dense[:, b])[0, 1], 6)
        assert correlation == want or abs(correlation - want) < 2e-6
