"""The scan of all entry minutes sends few of its searches down the tree of blocks."""

from __future__ import annotations

from barlab.operators import journal
from barlab.plans.sweep import entry_minute_scan


def test_only_searches_still_open_nearby_descend(spark, monkeypatch):
    """Prices, made up for the test, rise by one a minute: a take-profit of 10 is reached by all but the last ten entries."""
    descended, search = [], journal.first_touch
    monkeypatch.setattr(journal, "first_touch", lambda probes, *a, **k: descended.append(probes.count()) or search(probes, *a, **k))
    bars = spark.range(1, 201).selectExpr(
        "'f' feed", "'s' symbol", "id seq", "timestamp_ntz'2023-01-03' + make_dt_interval(0, 0, id) bar_time",
        *[f"CAST(100 + id AS DECIMAL(6,2)) {c}" for c in ("open", "high", "low")])
    found = entry_minute_scan(bars, "buy", 10, 5).collect()
    assert descended == [10]
    assert len(found) == 200
    assert sum(r.closed for r in found) == 190
    assert sum(r.net_pips for r in found) == 1900
