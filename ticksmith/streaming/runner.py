"""Starting the streaming jobs.

Every job reads a stream of topic records (``offset, partition, key, value,
timestamp``), drops re-delivered copies of a record with Spark's own
deduplication state, and hands each micro-batch to the job's ``process``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

def distinct_stream_records(records: DataFrame) -> DataFrame:
    """Each record of a replayed dump once, however late its topic partition is.

    All offsets are remembered: a watermark would bound the state, but would also
    drop first copies from partitions that lag behind.
    """
    return records.dropDuplicates(["partition", "offset"])


def start(records: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = False, processing_time: str | None = "10 seconds",
          query_name: str | None = None, dedupe: bool = True,
          shuffle_partitions: int | None = None) -> StreamingQuery:
    """Start ``process`` as the ``foreachBatch`` of a query over ``records``.

    ``dedupe`` is for dumps that hold records twice; the Kafka connector reads every
    offset once and needs none.  ``available_now`` processes what is in the source and stops (replays,
    backfills); otherwise the query runs with a processing-time trigger.
    ``shuffle_partitions`` sets the query's own shuffle and state-store
    partition count (fixed by the first checkpoint); the query runs on a copy
    of the session taken at start, so the caller's setting is restored.
    """
    src = distinct_stream_records(records) if dedupe else records
    writer = src.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if shuffle_partitions is None:
        return writer.start()
    conf = records.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def run_to_end(records: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               dedupe: bool = True, shuffle_partitions: int | None = None) -> None:
    """Process everything available now, then return."""
    q = start(records, process, checkpoint, available_now=True, dedupe=dedupe,
              shuffle_partitions=shuffle_partitions)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
