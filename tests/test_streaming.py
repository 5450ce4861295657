"""Streaming jobs against their batch forms, with and without restarts."""

import json
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.operators import alerts as AL
from ticksmith.operators import bars as B
from ticksmith.operators import contracts as C
from ticksmith.operators.decode import decode_ticks
from ticksmith.plans import streams as Q
from ticksmith.sources import FEED_SCHEMA, read_contract_feed, read_tick_feed
from ticksmith.streaming.bar_job import BAR_TABLE_SCHEMA
from ticksmith.streaming.contract_job import CHANGELOG_SCHEMA, ChangelogStreamJob
from ticksmith.streaming.replay import arriving, cut, run
from ticksmith.streaming.report_job import ReportStreamJob
from ticksmith.streaming.state import BatchTable
from ticksmith.streaming.watermarked import start_to_table, watermarked_bars
def _ticks(spark, sf):
    return decode_ticks(read_tick_feed(spark, sf), keep_broker_time=True)


def _bar_rows(df):
    cols = ["contract_id", "session_f", "win_start", "win_end", "min_price", "max_price", "sum_lots",
            "tick_cnt", "flash_cnt"]
    return {tuple(r[c] for c in cols) + (round(r["avg_spread"], 9),) for r in df.collect()}


def _alert_rows(rows):
    return {(r["partition"], r["offset"], r["alert_type"], r["contract_id"],
             json.dumps(json.loads(r["payload"]), sort_keys=True)) for r in rows}


def test_alert_stream_restart_equals_batch(spark, sf001):
    ticks = _ticks(spark, sf001)
    want = _alert_rows(AL.alert_payloads(AL.limit_alerts(ticks), AL.flash_alerts_arrival_order(ticks)).collect())
    got = Q.alert_stream_restart_job(spark, sf001).collect()
    assert _alert_rows(got) == want and len(got) >= len(want)


def _report_rows(rows):
    out = set()
    for r in rows:
        d = r.asDict()
        d.pop("updated_at")
        d["digest_state"] = json.dumps(json.loads(d["digest_state"]), sort_keys=True)
        for k in ("total_volume_t", "flash_share", "median_range"):
            if d[k] is not None:
                d[k] = round(d[k], 6)
        out.add(tuple(sorted(d.items())))
    return out


def test_changelog_stream_equals_batch(spark, sf001):
    want = {tuple(r) for r in C.decode_changes(read_contract_feed(spark, sf001)).collect()}
    got = Q.contract_changelog_stream_job(spark, sf001)
    assert {tuple(r) for r in got.select(*C.CHANGE_COLUMNS).collect()} == want


def test_watermarked_bars_agree_with_batch_bars(spark, sf001, tmp_path):
    for records, _ in arriving(read_tick_feed(spark, sf001), str(tmp_path / "src")):
        start_to_table(watermarked_bars(records), str(tmp_path / "bars"),
                       str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "bars")).collect()
    batch_bars = {(r["contract_id"], r["session"], r["win_start"]): r["tick_cnt"]
                  for r in B.minute_bars(decode_ticks(read_tick_feed(spark, sf001))).collect()}
    assert got
    for r in got:
        assert 0 < r["tick_cnt"] <= batch_bars[(r["contract_id"], r["session_f"], r["win_start"])]


def test_a_stateful_stream_restarts_after_a_batch_was_written(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "seen"), T.StructType([T.StructField("id", T.LongType())]))

    def arrive(first, stop_batch=None):
        spark.range(first, first + 3).write.mode("append").parquet(str(tmp_path / "src"))
        stream = spark.readStream.schema("id bigint").parquet(str(tmp_path / "src")).dropDuplicates(["id"])
        return run(stream, table.write_once, str(tmp_path / "ckpt"), stop_batch, dedupe=False)

    assert arrive(0, stop_batch=0)
    arrive(2)
    assert sorted(r["id"] for r in table.all_rows().collect()) == [0, 1, 2, 3, 4]


def test_a_dump_is_cut_once_in_arrival_order(spark, tmp_path):
    rows = [(i, 0, None, str(i), datetime(2024, 1, 1, 0, 0, i)) for i in (0, 1, 1, 9, 5, 30, 31)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = []
    for records, is_last in arriving(feed, str(tmp_path / "src")):
        run(records, lambda df, _: got.append(sorted(r["offset"] for r in df.collect())), str(tmp_path / "ckpt"),
            dedupe=False)
    assert is_last and got == [[0, 1, 1], [5], [9], [], [], [], [], [30, 31]]


def test_every_core_gets_a_part_of_a_chunk(spark, tmp_path):
    feed = spark.range(0, 64_000, 1, 1).selectExpr(
        "id as offset", "0 as partition", "'' as key", "'' as value", "timestamp_millis(id) as timestamp")
    assert cut(feed, str(tmp_path / "src")) == 8
    for i in range(8):
        files = list((tmp_path / "src" / f"_chunk={i}").glob("part-*.parquet"))
        assert len(files) >= spark.sparkContext.defaultParallelism


class Rows:
    """A report table in memory."""

    def __init__(self):
        self.rows = {}

    def upsert(self, rows, batch_id):
        self.rows.update({(r["exchange"], r["session_f"], r["day"]): r for r in rows.collect()})

    def tonnes(self):
        return sum(r["total_volume_t"] for r in self.rows.values())


def test_bars_wait_until_the_dictionary_has_been_read(spark, tmp_path):
    minute, start = 60_000, 1_700_000_040_000
    bars = BatchTable(spark, str(tmp_path / "bars"), BAR_TABLE_SCHEMA)
    changelog, target = ChangelogStreamJob(spark, str(tmp_path / "dictionary")), Rows()
    job = ReportStreamJob(spark, str(tmp_path / "report"), bars, changelog, target)

    def close_bar(batch, win_end):
        bars.write(spark.createDataFrame([("C1", "day", win_end - minute, win_end, 1.0, 2.0, 3, 0.1, 1, 0, "", "")],
                                         BAR_TABLE_SCHEMA), batch)

    def change_lot_size(batch, at_ms, lot_size):
        row = spark.createDataFrame([(0, batch, "C1", "upsert", "Wheat", "X", "PLN", lot_size, None)], CHANGELOG_SCHEMA)
        changelog.changelog.write(row.withColumn("broker_time", F.timestamp_millis(F.lit(at_ms))), batch)

    change_lot_size(0, start - minute, 10.0)
    close_bar(0, start + minute)
    job.process(None, 0)
    assert not target.rows                              # nothing is known of the dictionary yet
    changelog.caught_up(start + 2 * minute)
    close_bar(1, start + 10 * minute)
    job.process(None, 1)
    assert target.tonnes() == 30.0                      # the second bar waits
    change_lot_size(1, start + 5 * minute, 20.0)
    changelog.caught_up(start + 11 * minute)
    restarted = ReportStreamJob(spark, str(tmp_path / "report"), bars, changelog, target)
    restarted.process(None, 2)
    restarted.process(None, 2)                          # a replayed step adds nothing
    assert target.tonnes() == 30.0 + 60.0
