"""Incremental loading of candle file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.operators.running import number_rows
from barlab.sources.candles import DELIVERY, check_lines, delivery_report, line_chunk, normalize
from barlab.sources.bar_store import read_store
from barlab.streaming.runner import run_available


def load_incrementally(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Load candle deliveries as they land; returns the bar table.

    A delivery may arrive over several micro-batches and is judged by all of its
    lines so far. Per batch:

    * every line is stored typed, with the reason if it is invalid, under
      ``lines/batch_id=<id>``;
    * the reports of the touched series' deliveries are written under
      ``deliveries/batch_id=<id>``, rejected ones under ``quarantine/batch_id=<id>``;
    * the bars of every touched series are rebuilt - for each file its latest
      delivery counts, and only when accepted - numbered per series by file
      name and line number, and written under ``bars/batch_id=<id>`` together
      with the list of touched series. A series' current bars are those of
      the latest batch that touched it, so a series whose only file was
      replaced by a rejected delivery ends up empty.

    Batch-id folders make a replayed batch rewrite, not duplicate, its output.
    """
    deliveries_dir, lines_dir = f"{out_dir}/deliveries", f"{out_dir}/lines"
    quarantine_dir, bars_dir, touched_dir = f"{out_dir}/quarantine", f"{out_dir}/bars", f"{out_dir}/touched"

    def apply(batch: DataFrame, batch_id: int) -> None:
        check_lines(batch).drop("line").write.mode("overwrite").parquet(f"{lines_dir}/batch_id={batch_id}")
        touched = batch.select("feed", "symbol").distinct()
        lines_so_far = spark.read.parquet(lines_dir).drop("batch_id").join(touched, ["feed", "symbol"], "left_semi")
        report = delivery_report(lines_so_far, lines_so_far)
        report.write.mode("overwrite").parquet(f"{deliveries_dir}/batch_id={batch_id}")
        report.where(F.col("status") == "rejected").write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch_id={batch_id}"
        )
        judged = spark.read.parquet(f"{deliveries_dir}/batch_id={batch_id}")
        latest = judged.groupBy("file_name").agg(F.max_by(F.struct("landed_at", "status"), "landed_at").alias("_d"))
        loadable = latest.where(F.col("_d.status") == "accepted").select("file_name", F.col("_d.landed_at").alias("landed_at"))
        rows = lines_so_far.drop("reason").join(loadable, DELIVERY, "left_semi")
        rows = number_rows(rows, ["feed", "symbol"], ["file_name", "line_no", "line_id"], line_chunk(), out="id")
        normalize(rows).write.mode("overwrite").parquet(f"{bars_dir}/batch_id={batch_id}")
        touched.write.mode("overwrite").parquet(f"{touched_dir}/batch_id={batch_id}")

    run_available(lines, apply, checkpoint_dir, "candle_load")
    return current_candle_bars(spark, out_dir)


def delivery_status(spark: SparkSession, lines: DataFrame, notes: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Which deliveries are complete, by the number of lines that their vendor announced.

    The running count of lines per delivery is the stream's own state, kept in its
    checkpoint: a batch reads only its own lines and writes the counts it changed
    under ``counts/batch_id=<id>``. A restart goes on from the state, and a replayed
    batch rewrites its counts. One row per delivery of ``lines`` or ``notes``;
    ``status`` is 'complete', 'short', 'excess' or, without a note, 'unannounced'.
    """
    counts_dir = f"{out_dir}/counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")

    counted = lines.groupBy(*DELIVERY).agg(F.count("*").alias("received_lines"))
    run_available(counted, apply, checkpoint_dir, "delivery_status", output_mode="update")
    counts = read_store(spark, counts_dir, "file_name string, landed_at timestamp, received_lines bigint, batch_id bigint")
    if counts is None:
        counts = spark.createDataFrame([], "file_name string, landed_at timestamp, received_lines bigint")
    # A delivery's count only grows, so the latest is the largest.
    received = counts.groupBy(*DELIVERY).agg(F.max("received_lines").alias("received_lines"))
    announced = notes.groupBy(*DELIVERY).agg(F.max("line_count").alias("announced_lines"))
    both = received.join(announced, DELIVERY, "full").withColumn("received_lines", F.coalesce("received_lines", F.lit(0).cast("bigint")))
    status = (
        F.when(F.col("announced_lines").isNull(), "unannounced")
        .when(F.col("received_lines") < F.col("announced_lines"), "short")
        .when(F.col("received_lines") > F.col("announced_lines"), "excess")
        .otherwise("complete")
    )
    return both.select(*DELIVERY, "announced_lines", "received_lines", status.alias("status"))


# Expected-result SQL (DuckDB, tables as views).
CANDLE_DELIVERY_STATUS_SQL = """
WITH r AS (SELECT file_name, landed_at, count(*) AS received FROM bar_lines GROUP BY 1, 2),
n AS (SELECT DISTINCT file_name, landed_at, line_count FROM file_notes)
SELECT file_name, landed_at, line_count AS announced_lines, CAST(coalesce(received, 0) AS BIGINT) AS received_lines,
       CASE WHEN line_count IS NULL THEN 'unannounced' WHEN coalesce(received, 0) < line_count THEN 'short'
            WHEN received > line_count THEN 'excess' ELSE 'complete' END AS status
FROM r FULL JOIN n USING (file_name, landed_at)"""


def current_candle_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bars of each series as written by the latest batch that touched it."""
    touched = read_store(spark, f"{out_dir}/touched", None)
    bars = read_store(spark, f"{out_dir}/bars", None)
    if touched is None or bars is None:
        return spark.createDataFrame([], BAR_SCHEMA)
    latest = touched.groupBy("feed", "symbol").agg(F.max("batch_id").alias("batch_id"))
    return bars.join(latest, ["feed", "symbol", "batch_id"], "left_semi").drop("batch_id")


BAR_SCHEMA = (
    "feed string, symbol string, seq bigint, bar_time timestamp_ntz, open decimal(6,2), high decimal(6,2), "
    "low decimal(6,2), close decimal(6,2), pips decimal(6,2)"
)
