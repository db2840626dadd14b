"""Persistent tables: the bar store upsert and the restartable sweep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barlab.jobs import backtests
from barlab.operators.current import current_bars
from barlab.operators import touch
from barlab.plans import sweep
from barlab.session import latest_table, table_path, write_table
from barlab.sources.bar_store import merge_into_store
from barlab.sources.tables import read_table
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_bar_store_merge_is_idempotent_and_order_free(spark, tmp_path):
    versions = read_table(spark, data_dir("odd"), "minute_bars")
    cols = ["feed", "symbol", "seq", "bar_time", "open", "high", "low", "close", "ingested_at"]
    store = str(tmp_path / "store")
    late = versions.where(F.col("ingested_at") > F.lit("2023-01-01").cast("timestamp"))
    early = versions.where(F.col("ingested_at") <= F.lit("2023-01-01").cast("timestamp"))
    merge_into_store(spark, late, store)
    merge_into_store(spark, early, store)
    once = _rows(spark.read.parquet(store).select(*cols))
    merge_into_store(spark, versions, store)
    twice = _rows(spark.read.parquet(store).select(*cols))
    want = _rows(current_bars(versions).select(*cols))
    assert once == want
    assert twice == want


def test_sweep_restart_skips_finished_strategies(spark, tmp_path):
    tables = data_dir("sf0.01")
    bars = backtests.bars(spark, tables)
    strategies = read_table(spark, tables, "strategies")
    out = str(tmp_path / "sweep")
    first = strategies.where(F.col("strategy_id") < 5600)
    sweep.run_sweep(spark, bars, first, out, batch_size=60)
    done_before = spark.read.parquet(f"{out}/done").count()
    journal, stats = sweep.run_sweep(spark, bars, strategies, out, batch_size=60)
    valid = sweep.valid_strategies(strategies).count()
    assert spark.read.parquet(f"{out}/done").count() == valid
    assert done_before < valid
    again_journal, again_stats = sweep.run_sweep(spark, bars, strategies, out, batch_size=60)
    assert spark.read.parquet(f"{out}/done").count() == valid
    fresh = sweep.sweep_statistics(bars, strategies)
    assert _rows(stats) == _rows(fresh.select(*stats.columns))
    assert _rows(again_stats) == _rows(stats)
    assert _rows(again_journal) == _rows(journal)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == strategies.count() - valid


def test_sweep_summarises_the_bars_once_for_all_batches(spark, tmp_path, monkeypatch):
    tables, out, staged = data_dir("sf0.001"), str(tmp_path / "sweep"), []
    write = touch.materialize
    monkeypatch.setattr(touch, "materialize", lambda df, name: staged.append(name) or write(df, name))
    bars, strategies = current_bars(read_table(spark, tables, "minute_bars")), read_table(spark, tables, "strategies").limit(20)
    sweep.run_sweep(spark, bars, strategies, out, batch_size=5)
    assert staged == ["block-summaries"]
    sweep.run_sweep(spark, bars, strategies, out, batch_size=5)
    assert staged == ["block-summaries"]


def test_latest_table_is_found_by_name(spark):
    """By another session too: an unfinished run does not count, and results of earlier runs stay readable."""
    first = write_table(spark.range(3), "found_by_name")
    write_table(spark.range(5), "found_by_name")
    spark.range(9).write.parquet(f"{table_path(spark, 'found_by_name')}/unfinished")
    assert latest_table(spark.newSession(), "found_by_name").count() == 5
    assert first.count() == 3
    with pytest.raises(LookupError):
        latest_table(spark, "never_written")
