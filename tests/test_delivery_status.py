"""Line counts of deliveries that arrive over several batches and restarts."""

from __future__ import annotations

import datetime as dt

from barlab.streaming.candles import delivery_status
from barlab.streaming.runner import parquet_stream

SCHEMA = "file_name string, landed_at timestamp, line string"
AT = dt.datetime(2023, 1, 2, tzinfo=dt.timezone.utc)


def test_restart_and_replayed_batch_count_no_line_twice(spark, tmp_path):
    """Invented deliveries; after the first run the record of its last batch is lost, so that batch runs again."""
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    notes = spark.createDataFrame([("a", AT, 5), ("a", AT, 5), ("b", AT, 9), ("none", AT, 1)], "file_name string, landed_at timestamp, line_count bigint")

    def run(*deliveries: list[tuple[str, int]]) -> set[tuple]:
        for lines in deliveries:
            rows = [(name, AT, "x") for name, n in lines for _ in range(n)]
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = parquet_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema)
        found = delivery_status(spark, stream, notes, out, checkpoint).collect()
        return {(r.file_name, r.received_lines, r.status) for r in found}

    assert run([("a", 2), ("b", 4)], [("a", 1), ("c", 1)]) == {
        ("a", 3, "short"), ("b", 4, "short"), ("c", 1, "unannounced"), ("none", 0, "short")}
    commits = sorted((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    for lost in (commits[-1], commits[-1].with_name(f".{commits[-1].name}.crc")):
        lost.unlink()
    assert run([("a", 2), ("b", 6)]) == {("a", 5, "complete"), ("b", 10, "excess"), ("c", 1, "unannounced"), ("none", 0, "short")}
