"""Streaming minute bars with an exact per-record lateness rule.

A valid tick is late, and ignored, when its minute window ends at or before ``M - 30 s``, ``M``
being the greatest event time of valid ticks that arrived before it.  Stamped ticks carry ``M``, so
lateness is a plain filter.  What remains is a windowed aggregate in append mode: open windows
live in Spark's state store, and a bar is emitted once, when the watermark passes its end.

Spark's own late rule drops nothing more.  Its watermark comes from earlier micro-batches only, so
for every tick it is at most ``M - 30 s``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.operators.bars import bar_key_json, bar_value_json
from ticksmith.sinks.topics import Publisher
from ticksmith.streaming.stamping import LATENESS_MS, is_late
from ticksmith.streaming.state import BatchTable

BAR_TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("contract_id", T.StringType()), ("session_f", T.StringType()), ("win_start", T.LongType()),
    ("win_end", T.LongType()), ("min_price", T.DoubleType()), ("max_price", T.DoubleType()),
    ("sum_lots", T.LongType()), ("avg_spread", T.DoubleType()), ("tick_cnt", T.LongType()),
    ("flash_cnt", T.LongType()), ("key", T.StringType()), ("value", T.StringType()))])


def windowed_bars(ticks: DataFrame) -> DataFrame:
    """Bars of a stream of ticks, with their keyed message."""
    bars = (ticks.withWatermark("ts", f"{LATENESS_MS} milliseconds")
            .groupBy("contract_id", "session", F.window("ts", "1 minute").alias("w"))
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.sum("volume_lots").alias("sum_lots"), F.avg("spread").alias("avg_spread"),
                 F.count(F.lit(1)).alias("tick_cnt"), F.count_if("flash_crash").alias("flash_cnt"))
            .withColumns({"win_start": F.unix_millis("w.start"), "win_end": F.unix_millis("w.end")}))
    return (bars.withColumns({"key": bar_key_json(F.col("contract_id"), F.col("session")), "value": bar_value_json()})
            .withColumnRenamed("session", "session_f").select(BAR_TABLE_SCHEMA.names))


class BarStreamJob:
    """Minute bars from a stream of stamped ticks."""

    def __init__(self, spark: SparkSession, root: str, publish: Publisher | None = None):
        self.publish = publish
        self.bars = BatchTable(spark, os.path.join(root, "bars"), BAR_TABLE_SCHEMA)

    def closed(self, stamped: DataFrame) -> DataFrame:
        """The stream of closed bars."""
        return windowed_bars(stamped.where(~is_late()))

    def process(self, bars: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body over ``closed``: store the bars and publish what was stored."""
        written = self.bars.write_once(bars, batch_id)
        if self.publish is not None and written is not None:
            self.publish(written, batch_id)

    def bar_table(self) -> DataFrame:
        """Every closed bar written so far, each once."""
        return self.bars.all_rows()
