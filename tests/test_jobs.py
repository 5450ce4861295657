import os
import uuid

from pyspark.sql import functions as F

from ticksmith.plans import batch


def test_archive_ingest_routes_every_record_once(spark, sf001, tmp_path):
    target = str(tmp_path / "archive")
    for _ in range(2):  # a re-run replaces, never appends
        ticks = batch.tick_archive_ingest_job(spark, sf001, target=target)
    bad = spark.read.parquet(os.path.join(target, "quarantine"))
    feed = spark.read.parquet(os.path.join(sf001, "tick_feed.parquet"))
    distinct = feed.select("partition", "offset").distinct().count()
    good_keys = {(r[0], r[1]) for r in ticks.select("partition", "offset").collect()}
    bad_keys = {(r[0], r[1]) for r in bad.select("partition", "offset").collect()}
    assert ticks.count() == len(good_keys) and bad.count() == len(bad_keys)
    assert good_keys.isdisjoint(bad_keys) and len(good_keys) + len(bad_keys) == distinct
    assert ticks.filter(F.col("day") != F.to_date(F.from_utc_timestamp("ts", "Europe/Warsaw"))).count() == 0


def test_archive_ingest_cuts_a_larger_dump_into_more_parts(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(batch, "ARCHIVE_PART_RECORDS", 1000)
    batch.tick_archive_ingest_job(spark, sf001, target=str(tmp_path / "archive"))
    parts = {p.name.split("-")[1] for p in (tmp_path / "archive" / "ticks").glob("day=*/part-*.parquet")}
    assert len(parts) == -(-spark.read.parquet(os.path.join(sf001, "tick_feed.parquet")).count() // 1000)


def _table(df):
    return sorted(tuple(r[c] for c in df.columns if c != "updated_at") for r in df.collect())


def test_backfill_is_repeatable_and_keeps_other_days(spark, sf001, tmp_path):
    first = _table(batch.report_backfill_job(spark, sf001, target=str(tmp_path / f"a{uuid.uuid4().hex}")))
    second = _table(batch.report_backfill_job(spark, sf001, target=str(tmp_path / f"b{uuid.uuid4().hex}")))
    assert first == second
    store = spark.read.parquet(os.path.join(sf001, "report_store.parquet"))
    old = store.filter(F.col("day") < F.lit("2024-03-25").cast("date"))
    kept = {tuple(r[c] for c in store.columns if c != "updated_at") for r in old.collect()}
    assert kept <= set(first)


def test_asof_enrichment_sees_lot_size_correction(spark, sf001):
    asof = batch.enriched_bars_asof_job(spark, sf001).filter(F.col("contract_id") == "MWH-2405-0001")
    lots = {r["lot_size_t"] for r in asof.filter(F.col("win_end") < F.unix_millis(F.lit("2024-03-26 00:00:00").cast("timestamp"))).collect()}
    assert lots == {5.0}
    current = batch.enriched_bars_job(spark, sf001).filter(F.col("contract_id") == "MWH-2405-0001")
    assert {r["lot_size_t"] for r in current.select("lot_size_t").distinct().collect()} != {5.0}


def test_top_contracts_rank_by_tonnes(spark, sf001):
    from collections import defaultdict
    enriched = batch.enriched_bars_job(spark, sf001).withColumn(
        "day", F.to_date(F.from_utc_timestamp(F.timestamp_millis("win_end"), "Europe/Warsaw")))
    tonnes = defaultdict(float)
    for r in enriched.select("exchange", "day", "contract_id", (F.col("sum_lots") * F.col("lot_size_t")).alias("t")).collect():
        tonnes[(r["exchange"], r["day"], r["contract_id"])] += r["t"]
    per = defaultdict(list)
    for (ex, day, cid), t in tonnes.items():
        per[(ex, day)].append((-t, cid))
    want = set()
    for (ex, day), items in per.items():
        for rank, (neg, cid) in enumerate(sorted(items)[:5], start=1):
            want.add((ex, day, rank, cid))
    got = {(r["exchange"], r["day"], r["rank"], r["contract_id"]) for r in batch.top_contracts_by_tonnes_job(spark, sf001).collect()}
    assert got == want
