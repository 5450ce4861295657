"""Streaming daily report: enrich closed bars, recompute touched days, upsert.

Bars are enriched with the dictionary as it stood ``delay`` after their window end, so a bar waits
until the dictionary's topic has been read up to that time.  Nothing is copied while bars wait: bars
close in the order of their window ends, so one time per step says which of the bar table are done.

Per step:

1. the times between which bars are taken are stored first, so a replayed step takes the same bars;
2. these bars are enriched and stored, partitioned by trading day;
3. the report of each day that the step touched is recomputed from all enriched bars of that day, so
   values are totals, never increments; its rows replace their keys in the report table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.operators.bars import with_bar_day
from ticksmith.operators.enrich import ENRICH_DELAY_MS, ENRICHED_COLUMNS, enrich_bars_asof
from ticksmith.operators.report import daily_report
from ticksmith.streaming.contract_job import ChangelogStreamJob
from ticksmith.streaming.state import BatchTable

# Bars with a window end up to ``until_ms`` are reported; ``first_batch`` is the first batch of the
# bar table that may hold later ones.
STEP_SCHEMA = T.StructType([T.StructField("until_ms", T.LongType()), T.StructField("first_batch", T.LongType())])


class ReportStreamJob:
    """Keeps ``target``, a report table with ``upsert(rows, batch_id)``, up to date with ``bars``."""

    def __init__(self, spark: SparkSession, root: str, bars: BatchTable, changelog: ChangelogStreamJob, target,
                 delay_ms: int = ENRICH_DELAY_MS):
        self.spark = spark
        self.bars = bars
        self.changelog = changelog
        self.target = target
        self.delay_ms = delay_ms
        self.enriched_path = os.path.join(root, "enriched")
        self.steps = BatchTable(spark, os.path.join(root, "steps"), STEP_SCHEMA)

    def _next_step(self, done_ms: int, first_batch: int) -> tuple[int, int]:
        """How far the closed bars and the dictionary allow to go."""
        known = self.changelog.read_until_ms
        closed = self.bars.read_with_ids()
        if known is None or closed is None:
            return done_ms, first_batch
        ends = dict(closed.where(F.col("batch_id") >= first_batch).groupBy("batch_id").agg(F.max("win_end")).collect())
        until = max(done_ms, min(max(ends.values(), default=done_ms), known - self.delay_ms))
        waiting = [batch for batch, end in ends.items() if end > until]
        return until, min(waiting, default=max(ends, default=first_batch - 1) + 1)

    def process(self, closed: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body over the stream of the bar table, whose batches set the pace."""
        last = self.steps.latest_id(before=batch_id)
        done_ms, first_batch = (-1 << 62, 0) if last is None else self.steps.at(last).first()
        step = self.steps.at(batch_id)
        if step is None:
            step = self.steps.write_once(
                self.spark.createDataFrame([self._next_step(done_ms, first_batch)], STEP_SCHEMA), batch_id)
        until_ms = step.first()["until_ms"]
        if until_ms == done_ms:
            return
        bars = (self.bars.read_with_ids().where(F.col("batch_id") >= first_batch)
                .where((F.col("win_end") > done_ms) & (F.col("win_end") <= until_ms))
                .drop("batch_id", "key", "value").withColumnRenamed("session_f", "session"))
        enriched = with_bar_day(enrich_bars_asof(bars, self.changelog.changelog_table(), self.delay_ms))
        (enriched.select(*ENRICHED_COLUMNS, "day").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(self.enriched_path))
        stored = self.spark.read.parquet(self.enriched_path)
        days = [r["day"] for r in stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        self.target.upsert(daily_report(stored.where(F.col("day").isin(days)).drop("day", "batch_id")), batch_id)
