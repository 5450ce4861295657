"""Streaming dictionary changelog: validate, classify and append.

Each usable record of the changelog topic is appended to the changelog table
as an upsert or a delete; unusable records are counted by reason and skipped.
Rows are written once per batch id, so the table neither loses nor repeats a record.

Those who look up a contract as of some time must know that the topic has been read up to it.  A
quiet topic has no new record to tell; but each trigger of the query, with or without data, reads all
that was there when it started (the source must not limit its batches).  ``ReadTimes`` notes these times.
"""

from __future__ import annotations

import os
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from ticksmith.operators.contracts import CHANGE_COLUMNS, change_rejects, decode_changes
from ticksmith.streaming.state import BatchTable

CHANGELOG_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("partition", T.IntegerType()), ("offset", T.LongType()), ("contract_id", T.StringType()),
    ("kind", T.StringType()), ("commodity", T.StringType()), ("exchange", T.StringType()),
    ("currency", T.StringType()), ("lot_size_t", T.DoubleType()), ("broker_time", T.TimestampType()))])
REJECT_SCHEMA = T.StructType([T.StructField("reason", T.StringType()),
                              T.StructField("records", T.LongType())])


class ChangelogStreamJob:
    """Appends usable changelog records per batch and counts rejects by reason."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.changelog = BatchTable(spark, os.path.join(root, "changelog"), CHANGELOG_SCHEMA)
        self.rejects = BatchTable(spark, os.path.join(root, "rejects"), REJECT_SCHEMA)
        self.read_until_ms: int | None = None

    def process(self, records: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body: records of one micro-batch."""
        records = records.persist()
        try:
            self.changelog.write_once(decode_changes(records).select(*CHANGE_COLUMNS), batch_id)
            counts = change_rejects(records).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
            self.rejects.write_once(counts, batch_id)
        finally:
            records.unpersist()

    def caught_up(self, at_ms: int | None = None) -> None:
        """Note that every record up to this time (default: now) has been read."""
        self.read_until_ms = max(self.read_until_ms or 0, int(time.time() * 1000) if at_ms is None else at_ms)

    def changelog_table(self) -> DataFrame:
        """Every usable record appended so far."""
        return self.changelog.all_rows()

    def reject_counts(self) -> DataFrame:
        """Rejected records so far, per reason."""
        return self.rejects.all_rows().groupBy("reason").agg(F.sum("records").alias("records"))


class ReadTimes(StreamingQueryListener):
    """Tells a changelog job how far its running query has read the topic."""

    def __init__(self, query_id: str, job: ChangelogStreamJob):
        self.query_id = query_id
        self.job = job

    def _read(self, query_id, timestamp: str) -> None:
        if str(query_id) == self.query_id:
            self.job.caught_up(int(datetime.fromisoformat(timestamp).timestamp() * 1000))

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._read(event.progress.id, event.progress.timestamp)

    def onQueryIdle(self, event) -> None:
        self._read(event.id, event.timestamp)

    def onQueryTerminated(self, event) -> None:
        pass
