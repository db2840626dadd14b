"""Price extremes over ranges of bars against a direct scan, on random series."""

from __future__ import annotations

import random

import pytest

from barlab.operators.ranges import range_extremes
from barlab.operators.touch import block_summaries
from tests.test_first_touch import random_series

SERIES = ["feed", "symbol"]


@pytest.mark.parametrize("fanout", [3, 8])
def test_extremes_match_direct_scan(spark, fanout):
    """The clock turns back in one series, so that time does not rise with seq."""
    rng = random.Random(fanout)
    series = {("f", "A"): random_series(rng, 300, True), ("f", "B"): random_series(rng, 90, False)}
    bars = spark.createDataFrame(
        [(f, s, *bar) for (f, s), rows in series.items() for bar in rows],
        "feed string, symbol string, seq bigint, time timestamp_ntz, high decimal(7,2), low decimal(7,2)")
    ranges = []
    for _ in range(80):
        key = rng.choice(list(series))
        first, last = rng.choice(series[key]), rng.choice(series[key])
        ranges.append((*key, first[1], last[0]))
    df = spark.createDataFrame([*ranges, ("f", "missing", ranges[0][2], 5)], "feed string, symbol string, start timestamp_ntz, last bigint")
    found = range_extremes(df, block_summaries(bars, SERIES, 3, fanout), SERIES, "start", "last", fanout)
    want = set()
    for f, s, start, last in ranges:
        inside = [b for b in series[f, s] if b[1] >= start and b[0] <= last]
        if inside:
            want.add((f, s, start, last, len(inside), max(b[2] for b in inside), min(b[3] for b in inside)))
    assert {tuple(r) for r in found.collect()} == want
    assert len(want) > 20
