"""Journal statistics kept current while recorded trades arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.operators.journal import chunk_summaries, statistics_from_chunks
from barlab.operators.records import TRADE_ORDER, distinct_trades, records_statistics, trade_chunk
from barlab.sources.bar_store import read_store
from barlab.streaming.runner import run_available


def maintain_journal_statistics(
    spark: SparkSession,
    records: DataFrame,
    strategies: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Statistics per strategy over every trade record received so far.

    Statistics are a prefix scan over per-(strategy, entry date) chunk
    summaries (``chunk_summaries``), so a batch only recomputes the chunks it
    touches:

    * the batch is appended to ``<out_dir>/records/batch_id=<id>`` (rewritten,
      never duplicated, if the batch is replayed);
    * for each (strategy, date) the batch touches, the chunk summary is
      recomputed from that chunk's stored records - repeated rows count once,
      and order within the chunk follows entry time whatever the arrival
      order - and written under the batch id;
    * the latest summary per chunk is current, and the statistics fold the
      current chunks of each strategy in date order.

    Every strategy appears in the result, also without trades.
    """
    records_dir = f"{out_dir}/records"
    chunks_dir = f"{out_dir}/chunks"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{records_dir}/batch_id={batch_id}")
        touched = batch.select("strategy_id", trade_chunk().alias("_chunk")).distinct()
        stored = spark.read.parquet(records_dir).drop("batch_id").withColumn("_chunk", trade_chunk())
        affected = distinct_trades(stored.join(touched, ["strategy_id", "_chunk"], "left_semi").drop("_chunk"))
        summaries = chunk_summaries(affected, ["strategy_id"], TRADE_ORDER, trade_chunk())
        # A touched chunk whose records are all open still needs an (empty) current summary.
        summaries = touched.join(summaries, ["strategy_id", "_chunk"], "left")
        summaries.write.mode("overwrite").parquet(f"{chunks_dir}/batch_id={batch_id}")

    run_available(records, apply, checkpoint_dir, "journal_statistics")
    written = read_store(spark, chunks_dir, None)
    if written is None:
        return records_statistics(spark.createDataFrame([], records.schema), strategies)
    value_cols = [c for c in written.columns if c not in ("strategy_id", "_chunk", "batch_id")]
    latest = written.groupBy("strategy_id", "_chunk").agg(
        *[F.max_by(c, "batch_id").alias(c) for c in value_cols]
    ).where(F.col("_n").isNotNull())
    return statistics_from_chunks(latest, ["strategy_id"], groups=strategies.select("strategy_id"))
