"""Streaming alerts: limit alerts and the stateful flash-crash detector.

Limit alerts are stateless.  The detector keeps, per contract, the live flash times, pending
deadlines and the armed latch in Spark's state store.  It sees the ticks of a contract in arrival
order, each stamped with the clock it met, so no tick is dropped for lateness and a late tick can
still complete a pattern.

Deadlines are applied when a contract's next flash tick arrives.  Once the last one has passed, no
time is live and the latch is armed, as at the start; a timer then clears the contract's state.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ticksmith.operators import alerts
from ticksmith.operators.alerts import ALERT_COLUMNS, alert_payloads, detect_in_arrival_order, limit_alerts
from ticksmith.sinks.topics import Publisher
from ticksmith.streaming.stamping import LATENESS_MS
from ticksmith.streaming.state import BatchTable

ALERT_TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("partition", T.IntegerType()), ("offset", T.LongType()), ("alert_type", T.StringType()),
    ("contract_id", T.StringType()), ("payload", T.StringType()))])
PATTERN_SCHEMA = "partition int, offset bigint, contract_id string, window_start_ms bigint, " \
                 "window_end_ms bigint, flash_count bigint"


class FlashDetector(StatefulProcessor):
    """One contract's detector.  A micro-batch's flash ticks of a contract are held in memory while
    they are put in arrival order; the source's batch size bounds them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.detector = handle.getValueState("detector", "live array<bigint>, pending array<bigint>, armed boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = None
        if self.detector.exists():
            live, pending, armed = self.detector.get()
            state = {"live": live, "pending": pending, "armed": armed}
        ticks = pd.concat(list(rows)).sort_values(["timestamp", "partition", "offset"])
        raised, state = detect_in_arrival_order(ticks, state=state)
        self.detector.update((state["live"], state["pending"], state["armed"]))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(max(state["pending"]))
        yield pd.DataFrame(raised, columns=ALERT_COLUMNS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.detector.clear()
        yield pd.DataFrame([], columns=ALERT_COLUMNS)

    def close(self) -> None:
        pass


def pattern_alerts(stamped: DataFrame) -> DataFrame:
    """Flash-crash patterns in a stream of stamped ticks."""
    # Spark also loads the processor in a Python process beside the driver, which has no files that
    # were added to the session; so the code travels with it.
    for module in (alerts, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)
    # Without its event time, Spark has no ground to drop a tick as late.
    flash = (stamped.withWatermark("ts", f"{LATENESS_MS} milliseconds").where("flash_crash")
             .select("partition", "offset", "timestamp", "contract_id", "ts_ms", F.col("clock_ms").alias("g_ms")))
    return flash.groupBy("contract_id").transformWithStateInPandas(
        FlashDetector(), PATTERN_SCHEMA, outputMode="Append", timeMode="EventTime")


class AlertStreamJob:
    """Limit and flash-crash pattern alerts from a stream of stamped ticks."""

    def __init__(self, spark: SparkSession, root: str, publish: Publisher | None = None):
        self.publish = publish
        self.alerts = BatchTable(spark, os.path.join(root, "alerts"), ALERT_TABLE_SCHEMA)

    def raised(self, stamped: DataFrame) -> DataFrame:
        """The stream of both kinds of alerts."""
        return alert_payloads(limit_alerts(stamped), pattern_alerts(stamped))

    def process(self, alerts: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body over ``raised``: store the alerts and publish what was stored."""
        written = self.alerts.write_once(alerts, batch_id)
        if self.publish is not None and written is not None:
            self.publish(written.withColumnRenamed("payload", "value"), batch_id)

    def alert_table(self) -> DataFrame:
        """Every alert raised so far, each once."""
        return self.alerts.all_rows()
