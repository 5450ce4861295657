"""Minute bars as a native watermarked streaming aggregation.

The lighter alternative to ``BarStreamJob``: Spark's own event-time
watermark (``withWatermark``) and tumbling windows in append mode, with the
window state in the state store and an exactly-once file sink.  Spark moves
its watermark once per micro-batch, from the greatest event time of earlier
batches, so a tick is judged late against the previous batch only; ticks
that the per-record rule would drop can still count when they share a batch
with the ticks that made them late.  Use ``BarStreamJob`` where the
per-record rule must hold exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticksmith.operators.bars import bar_key_json
from ticksmith.operators.decode import decode_ticks


def watermarked_bars(records: DataFrame, delay: str = "30 seconds") -> DataFrame:
    """Streaming bars from a stream of tick-topic records."""
    # One watermark per query: copies of a record share their event time, so
    # they are dropped within the event-time watermark.
    ticks = (decode_ticks(records, distinct=False).withWatermark("ts", delay)
             .dropDuplicatesWithinWatermark(["partition", "offset"]))
    bars = (ticks
            .groupBy("contract_id", "session", F.window("ts", "1 minute"))
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.sum("volume_lots").alias("sum_lots"), F.avg("spread").alias("avg_spread"),
                 F.count(F.lit(1)).alias("tick_cnt"), F.count_if("flash_crash").alias("flash_cnt")))
    out = bars.select(
        "contract_id", F.col("session").alias("session_f"),
        F.unix_millis(F.col("window.start")).alias("win_start"),
        F.unix_millis(F.col("window.end")).alias("win_end"),
        "min_price", "max_price", "sum_lots", "avg_spread", "tick_cnt", "flash_cnt")
    value = F.to_json(F.struct(F.col("contract_id").alias("contractId"), "session_f", "win_start", "win_end",
                               "min_price", "max_price", "sum_lots", "avg_spread", "tick_cnt", "flash_cnt"))
    return out.withColumn("key", bar_key_json(F.col("contract_id"), F.col("session_f"))).withColumn("value", value)


def start_to_table(bars: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append closed bars to a Parquet table (exactly once)."""
    w = (bars.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_to_kafka(bars: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish closed bars as keyed messages (at least once)."""
    return (bars.select("key", "value").writeStream.format("kafka").outputMode("append")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
