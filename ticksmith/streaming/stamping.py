"""Decoded ticks stamped with the event-time clock, as one table that other streams read.

Whether a tick is late, and when an alert's window has passed, depends on every tick of any
contract that arrived earlier.  That order exists once, in the topic.  So one query decodes the
topic and writes each tick with ``clock_ms``, the greatest event time that arrived before it;
bars and alerts are then ordinary keyed streams over this table, with their state in Spark's
state store.

A micro-batch is one partition of the table, which readers see as a whole or not at all (see
``ticksmith.streaming.state``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.operators.alerts import with_prior_event_max
from ticksmith.operators.decode import decode_ticks
from ticksmith.streaming.state import BatchTable

LATENESS_MS = 30_000
MINUTE_MS = 60_000

STAMPED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("partition", T.IntegerType()), ("offset", T.LongType()), ("timestamp", T.TimestampType()),
    ("contract_id", T.StringType()), ("ts", T.TimestampType()), ("ts_ms", T.LongType()),
    ("price", T.DoubleType()), ("spread", T.DoubleType()), ("volume_lots", T.LongType()),
    ("price_change_pct", T.DoubleType()), ("flash_crash", T.BooleanType()), ("limit_up", T.BooleanType()),
    ("limit_down", T.BooleanType()), ("session", T.StringType()), ("clock_ms", T.LongType()))])


class StampedTicks:
    """The table of stamped ticks under ``path`` and the job that fills it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = BatchTable(spark, path, STAMPED_SCHEMA)
        # Clock after the last batch that this object wrote; a restart reads it from the table.
        self._last: tuple[int, int | None] | None = None

    def _clock_before(self, batch_id: int) -> int | None:
        if self._last is not None and self._last[0] == batch_id - 1:
            return self._last[1]
        last = self.table.latest_id(before=batch_id)
        return None if last is None else self._clock_of(self.table.at(last))

    @staticmethod
    def _clock_of(ticks: DataFrame) -> int | None:
        return ticks.agg(F.max(F.greatest("ts_ms", "clock_ms"))).first()[0]

    def process(self, records: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body over records of the tick topic; copies of one come together."""
        clock = self._clock_before(batch_id)
        ticks = decode_ticks(records, keep_broker_time=True).persist()
        try:
            written = self.table.write_once(with_prior_event_max(ticks).withColumn(
                "clock_ms", F.greatest(F.lit(clock).cast("bigint"), "g_ms")), batch_id)
        finally:
            ticks.unpersist()
        newest = None if written is None else self._clock_of(written)
        self._last = (batch_id, clock if newest is None else newest)

    def finish(self) -> None:
        """End a bounded input: a last row without a contract moves the clock past every open window."""
        last = self.table.latest_id()
        if last is None:
            return
        rows = self.table.at(last)
        if not rows.where("contract_id is null").isEmpty():
            return
        end = self._clock_of(rows) + MINUTE_MS + LATENESS_MS
        row = {"ts_ms": F.lit(end), "ts": F.timestamp_millis(F.lit(end)), "flash_crash": F.lit(False),
               "limit_up": F.lit(False), "limit_down": F.lit(False)}
        self.table.write(self.spark.range(1).select(
            *[row.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STAMPED_SCHEMA.fields]), last + 1)

    def stream(self) -> DataFrame:
        """The table as a stream."""
        return self.table.stream()

    def late_ticks(self) -> DataFrame:
        """Ticks whose minute had closed when they arrived; no bar holds them."""
        return self.table.all_rows().where(is_late())


def is_late(delay_ms: int = LATENESS_MS):
    """Whether a stamped tick's minute ended at least ``delay_ms`` before the clock it met."""
    win_end = F.col("ts_ms") - F.pmod("ts_ms", F.lit(MINUTE_MS)) + F.lit(MINUTE_MS)
    return F.coalesce(win_end <= F.col("clock_ms") - F.lit(delay_ms), F.lit(False))
