"""The block-tree first-touch search against a direct scan, on random series."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from barlab.operators.touch import first_touch, touches_nearby


def random_series(rng, n, clock_turns_back):
    t = dt.datetime(2023, 11, 4, 22, 0)
    bars = []
    price = 100.0
    for seq in range(1, n + 1):
        price += rng.uniform(-1, 1)
        lo, hi = sorted((price + rng.uniform(-2, 0), price + rng.uniform(0, 2)))
        bars.append((seq, t, D(f"{hi:.2f}"), D(f"{lo:.2f}")))
        t += dt.timedelta(minutes=1)
        if clock_turns_back and seq % 97 == 0:
            t -= dt.timedelta(hours=1)
    return bars


def direct_scan(bars, entry, upper, lower):
    hits = [b for b in bars if b[1] >= entry and (b[2] >= upper or b[3] <= lower)]
    return min(hits, key=lambda b: b[0]) if hits else None


@pytest.mark.parametrize("fanout", [2, 3, 8, 64])
@pytest.mark.parametrize("clock_turns_back", [False, True])
def test_matches_direct_scan(spark, fanout, clock_turns_back):
    rng = random.Random(fanout * 10 + clock_turns_back)
    series = {("f", "A"): random_series(rng, 400, clock_turns_back), ("f", "B"): random_series(rng, 150, False)}
    bar_rows = [(f, s, seq, t, hi, lo) for (f, s), bars in series.items() for seq, t, hi, lo in bars]
    bars = spark.createDataFrame(bar_rows, "feed string, symbol string, seq bigint, time timestamp_ntz, high decimal(7,2), low decimal(7,2)")
    probes = []
    for i in range(120):
        key = rng.choice(list(series) + [("f", "missing")])
        base = rng.choice(series.get(key, series[("f", "A")]))
        entry = base[1] + dt.timedelta(seconds=rng.choice([0, 0, 30]))
        mid = float(base[2] + base[3]) / 2
        upper = D(f"{mid + rng.uniform(0, 8):.2f}")
        lower = D(f"{mid - rng.uniform(0, 8):.2f}")
        probes.append((i, key[0], key[1], entry, upper, lower))
    probe_df = spark.createDataFrame(
        probes, "pid bigint, feed string, symbol string, entry_time timestamp_ntz, upper decimal(7,2), lower decimal(7,2)"
    )
    found = first_touch(probe_df, bars, fanout=fanout)
    got = {(r.feed, r.symbol, r.entry_time, r.upper, r.lower): r.close_seq for r in found.collect()}
    for _, f, s, entry, upper, lower in probes:
        want = direct_scan(series.get((f, s), []), entry, upper, lower)
        assert got.get((f, s, entry, upper, lower)) == (want[0] if want else None)


@pytest.mark.parametrize("clock_turns_back", [False, True])
def test_nearby_matches_are_the_first_of_all(spark, clock_turns_back):
    """A match given by the entry's own block is that of a direct scan; without turned clocks each such match is found."""
    rng, width = random.Random(7), 64
    series = random_series(rng, 400, clock_turns_back)
    bars = spark.createDataFrame([("f", "A", *b) for b in series], "feed string, symbol string, seq bigint, time timestamp_ntz, high decimal(7,2), low decimal(7,2)")
    entries = {seq: (t, D(f"{float(hi) + rng.uniform(0, 6):.2f}"), D(f"{float(lo) - rng.uniform(0, 6):.2f}")) for seq, t, hi, lo in series}
    trades = spark.createDataFrame([("f", "A", seq, *e) for seq, e in entries.items()], "feed string, symbol string, entry_seq bigint, entry_time timestamp_ntz, upper decimal(7,2), lower decimal(7,2)")
    got = {r.entry_seq: r.close_seq for r in touches_nearby(trades, bars, width=width).collect()}
    assert got.keys() == entries.keys()
    for seq, entry in entries.items():
        want = direct_scan(series, *entry)
        inside = want is not None and want[0] // width == seq // width
        assert got[seq] == (want[0] if inside else None) or (clock_turns_back and got[seq] is None)
    assert sum(x is not None for x in got.values()) > 100


def test_search_scans_the_bars_once_beside_their_summary(spark, tmp_path):
    path = str(tmp_path / "bars")
    spark.range(500).selectExpr(
        "'f' feed", "'s' symbol", "id seq", "timestamp_ntz'2022-01-03' + make_dt_interval(0, 0, id) time", "id high", "id low"
    ).write.parquet(path)
    bars = spark.read.parquet(path)
    probes = spark.sql("SELECT 'f' feed, 's' symbol, timestamp_ntz'2022-01-03' entry_time, 400L upper, -1L lower")
    found = first_touch(probes, bars, fanout=4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [r.close_seq for r in found.collect()] == [400]
    assert sum("high" in line and "Relation" in line for line in plan.splitlines()) == 1


def test_search_never_sorts_all_blocks_that_may_hold_a_match(spark):
    """A search that can end in any later block must keep one row per parent block, or its memory grows with the series."""
    bars = spark.sql(
        "SELECT 'f' feed, 's' symbol, id seq, timestamp_ntz'2022-01-03' + make_dt_interval(0, 0, id) time, id high, id low FROM range(500)"
    )
    probes = spark.sql("SELECT 'f' feed, 's' symbol, timestamp_ntz'2022-01-03' entry_time, 7L upper, -1L lower")
    found = first_touch(probes, bars, fanout=4)
    assert [(r.close_seq, r.close_high, r.close_low) for r in found.collect()] == [(7, 7, 7)]
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
