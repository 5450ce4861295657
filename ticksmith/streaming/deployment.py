"""The whole deployment: two feeds in, three outputs out.

The dictionary's topic and the tick topic are each read by one query.  The tick query decodes each
record once and stores it stamped with the clock; bars and alerts are streams over that table, and
the report follows the bar table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticksmith.sinks.topics import Publisher
from ticksmith.streaming import runner
from ticksmith.streaming.alert_job import AlertStreamJob
from ticksmith.streaming.bar_job import BarStreamJob
from ticksmith.streaming.contract_job import ChangelogStreamJob, ReadTimes
from ticksmith.streaming.report_job import ReportStreamJob
from ticksmith.streaming.stamping import StampedTicks


class Follower(NamedTuple):
    """A query over a table that another query writes."""
    name: str
    stream: Callable[[], DataFrame]
    process: Callable[[DataFrame, int], None]


class TickJob:
    """All jobs of a deployment, with their tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, report_target=None,
                 bar_publisher: Publisher | None = None, alert_publisher: Publisher | None = None):
        self.spark = spark
        self.changelog = ChangelogStreamJob(spark, os.path.join(root, "dictionary"))
        self.ticks = StampedTicks(spark, os.path.join(root, "ticks"))
        self.bars = BarStreamJob(spark, os.path.join(root, "bars"), bar_publisher)
        self.alerts = AlertStreamJob(spark, os.path.join(root, "alerts"), alert_publisher)
        self.report = ReportStreamJob(spark, os.path.join(root, "report"), self.bars.bars, self.changelog,
                                      report_target)

    def followers(self) -> dict[str, Follower]:
        """The queries behind the tick query, in the order in which data passes them."""
        return {f.name: f for f in (
            Follower("bars", lambda: self.bars.closed(self.ticks.stream()), self.bars.process),
            Follower("alerts", lambda: self.alerts.raised(self.ticks.stream()), self.alerts.process),
            Follower("report", self.bars.bars.stream, self.report.process))}

    def start(self, contracts: DataFrame, ticks: DataFrame, checkpoints: str, **options) -> list[StreamingQuery]:
        """Start every query over the two topics; ``options`` go to ``runner.start``."""
        def begin(name: str, stream: DataFrame, process: Callable[[DataFrame, int], None]) -> StreamingQuery:
            return runner.start(stream, process, os.path.join(checkpoints, name), dedupe=False, **options)

        dictionary = begin("dictionary", contracts, self.changelog.process)
        self.spark.streams.addListener(ReadTimes(dictionary.id, self.changelog))
        return [dictionary, begin("ticks", ticks, self.ticks.process),
                *[begin(f.name, f.stream(), f.process) for f in self.followers().values()]]
