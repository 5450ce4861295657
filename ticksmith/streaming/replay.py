"""Replay a topic dump through a streaming job in arrival order.

Without a broker, the dump is cut into chunks of consecutive arrival order (broker time,
partition, offset).  It is written once, with a folder for each chunk, in as many files as Spark
makes of it.  The job runs until it has read a chunk before the next one arrives; so one chunk is
one micro-batch.  Copies of a record share its broker time and so its micro-batch, where the jobs
drop them; no state has to remember every offset.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.sources import FEED_SCHEMA
from ticksmith.streaming import runner
from ticksmith.streaming.deployment import Follower

LEAST_CHUNKS = 8
CHUNK_RECORDS = 20_000_000


def cut(feed: DataFrame, path: str, n_chunks: int | None = None) -> int:
    """Write ``feed`` to ``path`` in folders ``_chunk=0``, ``_chunk=1`` and so on, consecutive in
    arrival order and of equal spans of broker time; returns their number."""
    at = F.unix_micros("timestamp")
    records, first, last = feed.agg(F.count(F.lit(1)), F.min(at), F.max(at)).first()
    n_chunks = n_chunks or max(LEAST_CHUNKS, math.ceil(records / CHUNK_RECORDS))
    first, last = first or 0, last or 0
    chunk = F.call_function("div", (at - F.lit(first)) * n_chunks, F.lit(last - first + 1).cast("bigint"))
    # Enough files for every core to decode a part of each chunk.
    per_file = max(1000, math.ceil(records / (n_chunks * feed.sparkSession.sparkContext.defaultParallelism)))
    (feed.select(*FEED_SCHEMA.names, chunk.alias("_chunk"))
     .write.mode("overwrite").option("maxRecordsPerFile", per_file).partitionBy("_chunk").parquet(path))
    return n_chunks


class StopAfter(Exception):
    """Raised to stop a query right after a batch's writes."""


def run(records: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
        stop_batch: int | None = None, dedupe: bool = True) -> bool:
    """Process what is available; with ``stop_batch``, fail after that batch's writes, before it
    commits, and start again from the checkpoint.  Returns whether that stop happened."""
    stopped = []

    def stopping(df: DataFrame, batch_id: int) -> None:
        process(df, batch_id)
        if batch_id == stop_batch:
            stopped.append(batch_id)
            raise StopAfter(f"stopped after the writes of batch {batch_id}")

    parts = records.sparkSession.sparkContext.defaultParallelism
    try:
        runner.run_to_end(records, stopping, checkpoint, dedupe=dedupe, shuffle_partitions=parts)
    except Exception:
        if not stopped:
            raise
        runner.run_to_end(records, process, checkpoint, dedupe=dedupe, shuffle_partitions=parts)
    return bool(stopped)


def arriving(feed: DataFrame, source: str) -> Iterator[tuple[DataFrame, bool]]:
    """Write the dump to the ``source`` folder, then let one chunk after another arrive; for each,
    give the stream over all that have arrived and whether it was the last."""
    spark = feed.sparkSession
    n_chunks = cut(feed, source)
    for i in range(n_chunks):
        # Where a span of time has no records, an empty file arrives.
        spark.createDataFrame([], FEED_SCHEMA).write.mode("append").parquet(os.path.join(source, f"_chunk={i}"))
        arrived = ",".join(str(k) for k in range(i + 1))
        yield (spark.readStream.schema(FEED_SCHEMA).parquet(os.path.join(source, f"_chunk={{{arrived}}}")),
               i == n_chunks - 1)


def replay(feed: DataFrame, process: Callable[[DataFrame, int], None], folder: str, name: str,
           followers: Sequence[Follower] = (), restart: bool = False, finish: Callable[[], None] | None = None) -> None:
    """Run ``process`` over the whole dump and, after each chunk, the queries that follow it.

    ``finish`` runs when the last chunk has been processed and before it is followed.  ``restart``
    stops every query once, after some batches.
    """
    stopped = dict.fromkeys([name, *[f.name for f in followers]], False)

    def go(query: str, stream: DataFrame, body: Callable[[DataFrame, int], None]) -> None:
        stop_batch = LEAST_CHUNKS // 2 if restart and not stopped[query] else None
        stopped[query] |= run(stream, body, os.path.join(folder, f"{query}_checkpoint"), stop_batch, dedupe=False)

    for records, is_last in arriving(feed, os.path.join(folder, f"{name}_source")):
        go(name, records, process)
        if is_last and finish is not None:
            finish()
        for f in followers:
            go(f.name, f.stream(), f.process)
    if restart and not all(stopped.values()):
        raise RuntimeError(f"not every query was stopped: {stopped}")
