"""The trade win model beats guessing on later trades it never saw."""

from __future__ import annotations

from barlab.jobs import backtests
from barlab.plans import sweep, win_model
from barlab.sources.tables import read_table
from tests.conftest import data_dir


def test_held_out_trades_are_predicted(spark):
    tables = data_dir("sf0.01")
    bars = backtests.bars(spark, tables)
    strategies = read_table(spark, tables, "strategies")
    resolved = sweep.sweep_resolved(bars, strategies)
    features = win_model.trade_features(resolved, bars, strategies)
    scored, metrics = win_model.train_and_score(features)
    assert metrics["test_rows"] > 100
    assert metrics["auc"] > 0.6
    assert metrics["accuracy"] > max(metrics["base_rate"], 1 - metrics["base_rate"])
    opened = resolved.where("exit_seq IS NULL").count()
    assert scored.count() == opened
    assert scored.where("p_win < 0 OR p_win > 1 OR p_win IS NULL").count() == 0
