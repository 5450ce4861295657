"""Sources.

Both topics are read with the Kafka record columns ``offset, partition, key,
value, timestamp``.  Offline they are Parquet dumps with those columns; live
they come from ``readStream.format("kafka")``, which yields the same columns
once ``value`` and ``key`` are cast to text.  Everything downstream only sees
that shape, so batch and streaming share the operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("session_f", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("total_volume_t", T.DoubleType()),
    T.StructField("minutes_cnt", T.LongType()),
    T.StructField("flash_minutes_cnt", T.LongType()),
    T.StructField("flash_share", T.DoubleType()),
    T.StructField("median_range", T.DoubleType()),
    T.StructField("digest_state", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])


def _table(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A dump stored as one large row group is read by one task, which would
    then decode the whole topic alone.  Large inputs have many splits and are
    left as they are, so raw payloads are never shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_tick_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick topic dump: one row per broker record, copies included."""
    return spread_input(spark.read.parquet(_table(data_dir, "tick_feed")))


def read_contract_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract dictionary changelog dump."""
    return spark.read.parquet(_table(data_dir, "contract_feed"))


def read_report_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily report table, as it was before the run."""
    return spark.read.parquet(_table(data_dir, "report_store"))


def read_session_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading hours: one row per session phase and continuous interval."""
    return spark.read.parquet(_table(data_dir, "session_calendar"))


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per broker record.

    A record re-delivered under the same ``(partition, offset)`` is an exact
    copy, so keeping any one of them is enough.  Callers that only need a few
    decoded columns should project before calling this, so the shuffle moves
    narrow rows rather than raw payloads.
    """
    return feed.dropDuplicates(["partition", "offset"])


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      extra_options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a stream of feed records (needs the Kafka connector).

    The record key and value arrive as bytes and are cast to text; the broker
    timestamp is kept because arrival order is part of the job's semantics.
    Records that expired before they were read fail the query.  The connector
    reads every offset once, so ``runner.start`` needs no deduplication here.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("offset").cast("bigint").alias("offset"),
        F.col("partition").cast("int").alias("partition"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet feed files as a stream, one or more files per batch.

    Used to replay a topic dump through the streaming jobs; files are taken in
    the order they were written.
    """
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))
