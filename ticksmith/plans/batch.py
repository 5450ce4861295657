"""Batch jobs over the topic dumps and the stored report table.

``data_dir`` holds ``tick_feed.parquet``, ``contract_feed.parquet`` and
``report_store.parquet``.  Jobs that write tables (ingest, backfill) write
under the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

import math
import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.operators import alerts as AL
from ticksmith.operators import bars as B
from ticksmith.operators import contracts as C
from ticksmith.operators import corrections as CR
from ticksmith.operators import coverage as CV
from ticksmith.operators import enrich as E
from ticksmith.operators import feed as FD
from ticksmith.operators import report as R
from ticksmith.operators import stored_report as SR
from ticksmith.operators import tonnage as TN
from ticksmith.operators.decode import decode_ticks, quarantine, split_records, with_trading_day
from ticksmith.operators.impact import flash_alert_impact
from ticksmith.session import checkpoint_root, configure, materialize, ship_package, work_dir
from ticksmith.sinks.topics import Publisher, folder_publisher
from ticksmith.sources import read_contract_feed, read_report_store, read_session_calendar, read_tick_feed

ARCHIVE_PART_RECORDS = 500_000


def _ticks(spark: SparkSession, data_dir: str, keep_broker_time: bool = False,
           where: Column | None = None) -> DataFrame:
    configure(spark)
    ship_package(spark)
    return decode_ticks(read_tick_feed(spark, data_dir), keep_broker_time, where=where)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    ship_package(spark)
    return C.decode_changes(read_contract_feed(spark, data_dir))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.minute_bars(_ticks(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.enrich_bars(_bars(spark, data_dir), C.current_contracts(_changes(spark, data_dir)))


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_report_store(spark, data_dir)


# -- decoding and the raw feed ----------------------------------------------

def decode_ticks_job(spark, data_dir):
    """Typed ticks from the topic dump: records whose JSON holds all ten keys with usable values, one per record."""
    return _ticks(spark, data_dir)


def tick_quarantine_job(spark, data_dir):
    """Records that decode to no tick, unchanged, for inspection or replay."""
    configure(spark)
    return quarantine(read_tick_feed(spark, data_dir))


def duplicate_tick_messages_job(spark, data_dir):
    """Message texts delivered under several offsets (producer retries), with copies and arrival span."""
    configure(spark)
    return FD.duplicate_messages(read_tick_feed(spark, data_dir))


def feed_lateness_job(spark, data_dir):
    """Per topic partition: ticks behind the event time already seen in offset order, and by how much."""
    return FD.feed_lateness(_ticks(spark, data_dir))


def partition_load_job(spark, data_dir):
    """Per topic partition: records, valid ticks, contracts and the busiest contract's share."""
    configure(spark)
    return FD.partition_load(read_tick_feed(spark, data_dir))


def late_ticks_job(spark, data_dir):
    """Valid ticks a streaming bar job drops as late (30 s watermark in arrival order), with the gap."""
    return FD.late_ticks(_ticks(spark, data_dir, keep_broker_time=True))


def clock_fault_ticks_job(spark, data_dir, max_skew_ms: int = 3_600_000):
    """Valid ticks whose event time is more than ``max_skew_ms`` from their broker time."""
    return FD.clock_fault_ticks(_ticks(spark, data_dir, keep_broker_time=True), max_skew_ms)


def contract_activity_job(spark, data_dir):
    """Per contract: ticks, first and last event time, sessions and share of the feed."""
    return FD.contract_activity(_ticks(spark, data_dir))


def session_label_counts_job(spark, data_dir):
    """Ticks and contracts per exact session label, exposing nulls and spelling variants."""
    return FD.session_label_counts(_ticks(spark, data_dir))


def session_spread_profile_job(spark, data_dir):
    """Quoted spread per contract, session and Warsaw day, to compare liquidity."""
    return FD.session_spread_profile(_ticks(spark, data_dir))


def price_quantiles_daily_job(spark, data_dir):
    """Daily price quartiles and 99th percentile per contract, within 1% of the exact values."""
    return FD.price_quantiles_daily(_ticks(spark, data_dir))


def feed_quality_daily_job(spark, data_dir):
    """Daily health of the tick topic by arrival day."""
    configure(spark)
    return FD.feed_quality_daily(read_tick_feed(spark, data_dir), C.current_contracts(_changes(spark, data_dir)))


def tick_archive_ingest_job(spark, data_dir, target: str | None = None):
    """Decode the topic dump into a typed tick table partitioned by trading
    day and a quarantine table; each distinct record lands in exactly one.
    Re-running replaces both outputs."""
    configure(spark)
    root = target or os.path.join(checkpoint_root(spark), "tick_archive")
    feed = read_tick_feed(spark, data_dir)
    # Each task sorts its part twice, so its memory must not grow with the dump.
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(feed.count() / ARCHIVE_PART_RECORDS))
    records = split_records(feed, parts).persist()
    good = with_trading_day(records.filter("valid").select(
        "partition", "offset", "contract_id", "ts", "ts_ms", "price", "spread", "volume_lots",
        "price_change_pct", "flash_crash", "limit_up", "limit_down", "session"))
    bad = records.filter(~F.col("valid")).select("partition", "offset", "key", "value", "timestamp")
    ticks_path, bad_path = os.path.join(root, "ticks"), os.path.join(root, "quarantine")
    (good.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(ticks_path))
    bad.write.mode("overwrite").parquet(bad_path)
    records.unpersist()
    return spark.read.parquet(ticks_path)


# -- bars -------------------------------------------------------------------

def minute_bars_job(spark, data_dir):
    """One-minute bars per contract and session from all valid ticks."""
    return _bars(spark, data_dir)


def hourly_bars_job(spark, data_dir):
    """Minute bars rolled up to UTC hours, measures kept consistent."""
    return B.hourly_bars(_bars(spark, data_dir))


def bar_messages_job(spark, data_dir):
    """Each minute bar as a keyed JSON message, as published to the bar topic."""
    return B.bar_messages(_bars(spark, data_dir))


def session_split_minutes_job(spark, data_dir):
    """Contract-minutes whose ticks carry more than one session label."""
    return B.session_split_minutes(_bars(spark, data_dir))


def bar_trading_day_job(spark, data_dir):
    """Each bar's trading day: the Warsaw date of its exclusive window end."""
    return B.bar_trading_day(_bars(spark, data_dir))


def bar_corrections_job(spark, data_dir, publish: Publisher | None = None):
    """Complete bars for those that late ticks would have changed or created, also published as
    bar messages (by default to a folder under the checkpoint root)."""
    bars = materialize(CR.bar_corrections(_ticks(spark, data_dir, keep_broker_time=True)))
    publish = publish or folder_publisher(work_dir(spark, "bar_corrections"))
    publish(B.bar_messages(bars), 0)
    return bars.withColumnRenamed("session", "session_f")


def bar_gaps_job(spark, data_dir):
    """Stretches of minutes without trades inside trading hours, per contract and session."""
    return CV.bar_gaps(_bars(spark, data_dir), read_session_calendar(spark, data_dir))


# -- dictionary ---------------------------------------------------------------

def contract_changes_decoded_job(spark, data_dir):
    """Usable dictionary changelog records as typed upserts and deletes."""
    return _changes(spark, data_dir)


def contract_change_rejects_job(spark, data_dir):
    """Unusable dictionary changelog records with the reason, for cleaning the topic."""
    configure(spark)
    return C.change_rejects(read_contract_feed(spark, data_dir))


def contracts_current_job(spark, data_dir):
    """The dictionary in force now: the latest usable record per contract; deletes remove."""
    return C.current_contracts(_changes(spark, data_dir))


def contracts_at_cutoff_job(spark, data_dir, cutoff: str = "2024-03-27T00:00:00Z"):
    """The dictionary as of a broker time ``cutoff``."""
    return C.contracts_at(_changes(spark, data_dir), F.to_timestamp(F.lit(cutoff)))


def contract_versions_job(spark, data_dir):
    """Every version of each contract's entry with the broker-time interval it was in force."""
    return C.contract_versions(_changes(spark, data_dir))


def lot_size_changes_job(spark, data_dir):
    """Upserts that changed a contract's lot size, with old and new value."""
    return C.lot_size_changes(_changes(spark, data_dir))


# -- enrichment -----------------------------------------------------------------

def enriched_bars_job(spark, data_dir):
    """Minute bars joined to the current dictionary; unmatched bars get defaults and ``dict_ok`` false."""
    return _enriched(spark, data_dir)


def enriched_bars_asof_job(spark, data_dir):
    """Minute bars joined to the dictionary as it stood 30 s after each bar closed."""
    return E.enrich_bars_asof(_bars(spark, data_dir), _changes(spark, data_dir))


def quarantined_bars_job(spark, data_dir):
    """Per Warsaw day and contract, bars that found no dictionary entry."""
    return TN.quarantined_bars(_enriched(spark, data_dir))


def unknown_contracts_job(spark, data_dir):
    """Contracts that tick but have no current entry, with their activity."""
    ticks = _ticks(spark, data_dir)
    changes = materialize(_changes(spark, data_dir))
    current = C.current_contracts(changes).select("contract_id")
    deleted = changes.filter(F.col("kind") == "delete").select("contract_id").distinct() \
        .withColumn("was_deleted", F.lit(True))
    per = (ticks.join(current, "contract_id", "left_anti").groupBy("contract_id")
           .agg(F.count(F.lit(1)).alias("ticks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return per.join(deleted, "contract_id", "left").select(
        "contract_id", "ticks", "first_ts", "last_ts",
        F.coalesce(F.col("was_deleted"), F.lit(False)).alias("was_deleted"))


def commodity_day_tonnes_job(spark, data_dir):
    """Tonnes per commodity, currency and trading day, with contracts and bars behind them."""
    return TN.commodity_day_tonnes(_enriched(spark, data_dir))


def contract_day_summary_job(spark, data_dir):
    """Daily activity per contract: price extremes, lots, tonnes, bars, ticks, flash bars."""
    return TN.contract_day_summary(_enriched(spark, data_dir))


def exchange_hourly_tonnes_job(spark, data_dir):
    """Hourly tonnes per exchange, for intraday volume profiles."""
    return TN.exchange_hourly_tonnes(_enriched(spark, data_dir))


def top_contracts_by_tonnes_job(spark, data_dir, k: int = 5):
    """The ``k`` contracts with most tonnes per exchange and trading day."""
    return TN.top_contracts_by_tonnes(_enriched(spark, data_dir), k)


# -- report -------------------------------------------------------------------

def daily_report_job(spark, data_dir):
    """The daily report per exchange, session and trading day, with its range sketch."""
    return R.daily_report(_enriched(spark, data_dir))


def running_report_job(spark, data_dir):
    """The daily report after each bar, over that bar and all earlier bars of its key."""
    return R.running_report(_enriched(spark, data_dir))


def report_restatement_job(spark, data_dir):
    """Tonnes as streamed and as they should be, the difference split into late ticks and dictionary changes."""
    return CR.report_restatement(_ticks(spark, data_dir, keep_broker_time=True), _changes(spark, data_dir))


def exchange_day_quality_job(spark, data_dir):
    """Shares of quarantined bars and of rejected dictionary records per exchange and day."""
    return CV.exchange_day_quality(_bars(spark, data_dir), read_contract_feed(spark, data_dir))


def range_sketch_buckets_job(spark, data_dir):
    """The daily range sketches as one row per bucket plus the zero count."""
    return R.range_sketch_buckets(_enriched(spark, data_dir))


def range_quantiles_job(spark, data_dir):
    """Several quantiles of bar price range from each daily sketch."""
    return R.range_quantiles(_enriched(spark, data_dir))


def median_range_error_job(spark, data_dir):
    """Sketch median versus exact lower median of bar ranges, per report key."""
    return R.median_range_error(_enriched(spark, data_dir))


def digest_buckets_job(spark, data_dir):
    """Stored sketch JSON parsed into typed bucket rows."""
    return SR.digest_buckets(_store(spark, data_dir))


def sketch_json_roundtrip_job(spark, data_dir):
    """Stored sketches re-encoded canonically and read back; ``same`` must hold."""
    return SR.sketch_json_roundtrip(_store(spark, data_dir))


def sketch_merge_groups_job(spark, data_dir):
    """Stored sketches merged per exchange and session across days."""
    return SR.sketch_merge_groups(_store(spark, data_dir))


def multi_day_median_job(spark, data_dir):
    """Median and 90th percentile of bar range per exchange and session, from merged sketches."""
    return SR.multi_day_median(_store(spark, data_dir))


def cross_day_rollup_job(spark, data_dir):
    """The stored report rolled up across days per exchange and session."""
    return SR.cross_day_rollup(_store(spark, data_dir))


def report_table_check_job(spark, data_dir):
    """Broken rules in the stored report table, one row per row and rule."""
    return SR.table_check(_store(spark, data_dir))


def report_drift_job(spark, data_dir):
    """Keys where recomputed and stored report rows disagree or exist on one side only."""
    return SR.drift(_store(spark, data_dir), daily_report_job(spark, data_dir))


def report_upsert_job(spark, data_dir):
    """The report table after replacing stored rows with recomputed ones by key."""
    return SR.upsert(_store(spark, data_dir), daily_report_job(spark, data_dir))


def report_week_rollup_job(spark, data_dir):
    """Weekly report per exchange and session from the upserted table, with merged sketches."""
    return SR.week_rollup(report_upsert_job(spark, data_dir))


def report_backfill_job(spark, data_dir, first_day: date = date(2024, 3, 25),
                        last_day: date = date(2024, 4, 5), target: str | None = None):
    """Recompute the report for ``[first_day, last_day]`` from the feeds and
    upsert those keys into the report table, written to ``target``
    (default: a folder under the checkpoint root).  Returns the table."""
    fresh = daily_report_job(spark, data_dir).filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    table = SR.upsert(_store(spark, data_dir), fresh)
    path = target or os.path.join(checkpoint_root(spark), "report_backfill")
    table.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.parquet(path)


# -- alerts -------------------------------------------------------------------

def limit_alerts_job(spark, data_dir):
    """One alert per valid limit-flagged tick; limit-up wins when both flags are set."""
    return AL.limit_alerts(_ticks(spark, data_dir, where=AL.at_limit()))


def limit_alert_counts_job(spark, data_dir):
    """Limit alerts per contract, Warsaw day and direction, with the range of price changes."""
    return AL.limit_alert_counts(limit_alerts_job(spark, data_dir))


def flash_trailing_count_job(spark, data_dir):
    """For each flash tick, the contract's flash ticks in the trailing five minutes."""
    return AL.flash_trailing_count(_ticks(spark, data_dir, where=F.col("flash_crash")))


def flash_alerts_job(spark, data_dir):
    """One flash-crash pattern alert per episode, re-armed 30 s after the burst thins out."""
    return AL.flash_alerts(_ticks(spark, data_dir, where=F.col("flash_crash")))


def flash_alerts_no_delay_job(spark, data_dir):
    """Flash-crash alerts with immediate re-arming: trailing count exactly three."""
    return AL.flash_alerts_no_delay(_ticks(spark, data_dir, where=F.col("flash_crash")))


def flash_alerts_arrival_order_job(spark, data_dir):
    """Flash-crash alerts as the stateful detector sees ticks in arrival order."""
    return AL.flash_alerts_arrival_order(_ticks(spark, data_dir, keep_broker_time=True))


def flash_threshold_sweep_job(spark, data_dir):
    """Alerts that other thresholds and window lengths would have raised, to tune the flash-crash alert."""
    return AL.flash_threshold_sweep(_ticks(spark, data_dir, where=F.col("flash_crash")))


def flash_alert_impact_job(spark, data_dir):
    """Per flash-crash alert: price before the burst, depth of the fall and time to recover."""
    ticks = materialize(_ticks(spark, data_dir).select(
        "partition", "offset", "contract_id", "ts_ms", "price", "flash_crash"))
    return flash_alert_impact(materialize(AL.flash_alerts(ticks)), ticks)


def flash_alert_summary_job(spark, data_dir):
    """Flash-crash alerts per contract and Warsaw day, with the flash ticks behind them."""
    ticks = materialize(_ticks(spark, data_dir, where=F.col("flash_crash")))
    return AL.flash_alert_summary(AL.flash_alerts(ticks), ticks)


def alert_feed_job(spark, data_dir):
    """The alert topic contents: limit and pattern alerts, each as JSON with its type's keys."""
    # Only flagged ticks reach either alert path; decode once, keep those.
    ticks = materialize(_ticks(spark, data_dir, where=AL.at_limit() | F.col("flash_crash")))
    return AL.alert_payloads(AL.limit_alerts(ticks), AL.flash_alerts(ticks))
