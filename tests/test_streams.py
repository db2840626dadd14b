"""Streams: how deliveries form batches, and what a batch reads and rewrites."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from barlab.plans.backtest import DEFAULT_STRATEGY
from barlab.sources.bar_store import STORE_SCHEMA, merge_into_store
from barlab.streaming import bars as streams
from barlab.streaming.runner import parquet_stream, run_available


def _bars(spark, *days: dt.datetime, first: int = 1):
    """Three flat minutes from 09:00 of each day; prices are made up for the test."""
    rows = [
        ("a", "X", first + 3 * i + m, day.replace(hour=9, minute=m), 100, 101, 99, 100, day.replace(hour=20))
        for i, day in enumerate(days) for m in range(3)
    ]
    given = "feed string, symbol string, seq bigint, bar_time timestamp_ntz, open int, high int, low int, close int, ingested_at timestamp"
    types = dict(c.split(" ") for c in STORE_SCHEMA.split(", "))
    return spark.createDataFrame(rows, given).selectExpr(*[f"CAST({c} AS {types[c]}) AS {c}" for c in list(types)[:9]])


def test_waiting_files_share_a_batch(spark, tmp_path):
    landing, sizes = str(tmp_path / "landing"), []
    spark.range(70).repartition(7).write.parquet(landing)
    run_available(parquet_stream(spark, landing, "id bigint"), lambda b, _: sizes.append(b.count()), str(tmp_path / "c"), "waiting")
    assert sizes == [70]


def test_a_merge_rewrites_only_the_months_it_touches(spark, tmp_path):
    store = tmp_path / "store"
    merge_into_store(spark, _bars(spark, dt.datetime(2023, 1, 10), dt.datetime(2023, 6, 10)), str(store))
    before = set(Path(store).rglob("*.parquet"))
    merged = merge_into_store(spark, _bars(spark, dt.datetime(2023, 6, 11), first=7), str(store))
    assert merged.count() == 9
    kept = before & set(Path(store).rglob("*.parquet"))
    assert kept and kept == {p for p in before if "month=1" in p.parts}


def test_a_batch_searches_no_bars_before_its_own(spark, tmp_path, monkeypatch):
    landing, searched = str(tmp_path / "landing"), []
    resolve = streams.resolve_trades
    monkeypatch.setattr(streams, "resolve_trades", lambda todo, bars: searched.append(bars.count()) or resolve(todo, bars))
    for i, day in enumerate((dt.datetime(2023, 1, 10), dt.datetime(2023, 1, 11))):
        bars = _bars(spark, day, first=1 + 3 * i)
        bars.write.mode("append").parquet(landing)
        streams.resolve_trades_stream(
            spark, parquet_stream(spark, landing, bars.schema), DEFAULT_STRATEGY,
            str(tmp_path / "store"), str(tmp_path / "trades"), str(tmp_path / "checkpoint"))
    assert searched == [3, 3]
