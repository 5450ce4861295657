"""Streaming jobs over replays of the topic dumps.

Each function takes ``(spark, data_dir)``, runs streaming jobs over a dump cut into arrival-ordered
chunks (see ``ticksmith.streaming.replay``) and returns the final table.  The restart variants stop
every query right after a batch's writes, before its checkpoint commits the batch, and start it
again from the same checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.session import configure, ship_package, work_dir
from ticksmith.sinks.report_table import ParquetReportTable
from ticksmith.sinks.topics import folder_publisher
from ticksmith.sources import read_contract_feed, read_report_store, read_tick_feed
from ticksmith.streaming.deployment import TickJob
from ticksmith.streaming.replay import replay


def _deploy(spark: SparkSession, name: str) -> tuple[TickJob, str]:
    """A deployment with its tables and topics in a new folder."""
    configure(spark)
    ship_package(spark)
    root = work_dir(spark, name)
    target = ParquetReportTable(spark, os.path.join(root, "report_table"))
    return TickJob(spark, os.path.join(root, "job"), target, folder_publisher(os.path.join(root, "bar_topic")),
                   folder_publisher(os.path.join(root, "alert_topic"))), root


def _replay_changelog(job: TickJob, data_dir: str, root: str) -> None:
    replay(read_contract_feed(job.spark, data_dir), job.changelog.process, root, "dictionary")
    job.changelog.caught_up()


def _replay_ticks(job: TickJob, data_dir: str, root: str, *followers: str, restart: bool = False) -> None:
    known = job.followers()
    replay(read_tick_feed(job.spark, data_dir), job.ticks.process, root, "ticks",
           [known[name] for name in followers], restart, job.ticks.finish)


def tick_bar_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the streaming bar job, with their messages."""
    job, root = _deploy(spark, "tick_bar_stream")
    _replay_ticks(job, data_dir, root, "bars")
    return job.bars.bar_table().select("contract_id", "session_f", "win_start", "key", "value")


def bar_stream_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table after every query was stopped mid-run and restarted from its checkpoint."""
    job, root = _deploy(spark, "bar_stream_restart")
    _replay_ticks(job, data_dir, root, "bars", restart=True)
    return job.bars.bar_table().drop("key", "value")


def contract_changelog_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog table of the streaming dictionary job."""
    job, root = _deploy(spark, "contract_changelog_stream")
    _replay_changelog(job, data_dir, root)
    return job.changelog.changelog_table()


def alert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the streaming alert job, each once."""
    job, root = _deploy(spark, "alert_stream")
    _replay_ticks(job, data_dir, root, "alerts")
    return job.alerts.alert_table()


def alert_stream_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published alert topic after a stop and restart (repeats allowed)."""
    job, root = _deploy(spark, "alert_stream_restart")
    _replay_ticks(job, data_dir, root, "alerts", restart=True)
    topic = spark.read.parquet(os.path.join(root, "alert_topic"))
    return topic.select("partition", "offset", "alert_type", "contract_id", F.col("value").alias("payload"))


def _report(spark: SparkSession, data_dir: str, name: str, *followers: str, restart: bool = False) -> DataFrame:
    job, root = _deploy(spark, name)
    job.report.target.create_from(read_report_store(spark, data_dir))
    _replay_changelog(job, data_dir, root)
    _replay_ticks(job, data_dir, root, *followers, restart=restart)
    return job.report.target.read()


def daily_report_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table after the streaming report job took in all closed bars."""
    return _report(spark, data_dir, "daily_report_stream", "bars", "report")


def report_restart_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table after every query was stopped mid-run and restarted."""
    return _report(spark, data_dir, "report_restart_replay", "bars", "report", restart=True)


def full_tick_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table after the whole deployment ran over both feeds."""
    return _report(spark, data_dir, "full_tick_job", "bars", "alerts", "report")
