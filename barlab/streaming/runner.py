"""Running a stream until the data available now is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def parquet_stream(spark: SparkSession, landing_dir: str, schema, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Stream the Parquet files of ``landing_dir`` in arrival (modification time) order.

    A micro-batch takes waiting files up to ``max_bytes_per_trigger``, at least
    one. Every batch has fixed costs and may rewrite what an earlier one wrote,
    so the number of batches must not follow the number of files, of which a
    delivery can have hundreds.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def run_available(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    name: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    ``trigger(availableNow=True)`` honours the source's batch limits, so the
    same code serves a catch-up run and, with a processing-time trigger, a
    long-running job. A stream with aggregates needs ``output_mode`` "update".
    """
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
