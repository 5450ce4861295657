"""Message sinks used inside ``foreachBatch``.

A publisher takes a DataFrame with ``value`` (and optionally ``key``) text
columns and the batch id.  Publishing is at-least-once: a replayed batch sends
its messages again, so nothing waits for a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Publisher = Callable[[DataFrame, int], None]


def kafka_publisher(bootstrap_servers: str, topic: str,
                    extra_options: dict[str, str] | None = None) -> Publisher:
    """Publish to a Kafka topic (needs the Kafka connector on the classpath)."""
    def publish(messages: DataFrame, batch_id: int) -> None:
        cols = [F.col("value").cast("string")]
        if "key" in messages.columns:
            cols.insert(0, F.col("key").cast("string"))
        writer = (messages.select(*cols).write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
        for k, v in (extra_options or {}).items():
            writer = writer.option(k, v)
        writer.save()
    return publish


def folder_publisher(path: str) -> Publisher:
    """Append messages to a Parquet folder standing in for a topic; replays
    append again, as a topic would receive them again."""
    def publish(messages: DataFrame, batch_id: int) -> None:
        (messages.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(path))
    return publish
