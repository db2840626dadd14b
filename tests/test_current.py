"""Current bars: the latest version of every bar."""

from __future__ import annotations

import datetime as dt

from barlab.operators.current import current_versions


def _versions(spark):
    at = [dt.datetime(2023, 1, day) for day in (1, 2, 3)]
    rows = [("a", "X", 1, 1, at[0]), ("a", "X", 1, 3, at[2]), ("a", "X", 1, 2, at[1]), ("a", "X", 1, 3, at[2]),
            ("a", "X", 2, 4, at[0]), ("b", "X", 1, None, at[1]), ("b", "X", 1, 5, at[0])]
    return spark.createDataFrame(rows, "feed string, symbol string, seq bigint, open int, ingested_at timestamp")


def test_latest_version_wins_and_copies_count_once(spark):
    got = current_versions(_versions(spark)).select("feed", "symbol", "seq", "open").collect()
    assert sorted(map(tuple, got), key=repr) == [("a", "X", 1, 3), ("a", "X", 2, 4), ("b", "X", 1, None)]


def test_reading_tasks_hold_no_table_of_bars(spark, capsys):
    current_versions(_versions(spark)).explain()
    before_shuffle = capsys.readouterr().out.split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
