import json
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticksmith.operators import contracts as C
from ticksmith.sources import FEED_SCHEMA, read_contract_feed
from tests import model


def _feed(spark, values):
    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(i, 0, "C0", v, base.replace(hour=i % 24)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _current(spark, values):
    return {r["contract_id"]: r.asDict() for r in C.current_contracts(C.decode_changes(_feed(spark, values))).collect()}


FULL = json.dumps({"contractId": "C0", "commodity": "wheat", "exchange": "VIS", "currency": "PLN", "lotSizeT": 50})


def test_dictionary_rules(spark):
    def lot(x):
        return json.dumps({"contractId": "C0", "lotSizeT": x})

    assert _current(spark, [lot(50), lot(100)])["C0"]["lot_size_t"] == 100.0
    assert _current(spark, [FULL, json.dumps({"contractId": "C0"})])["C0"] == {
        "contract_id": "C0", "commodity": "UNKNOWN", "exchange": "UNKNOWN", "currency": "UNKNOWN", "lot_size_t": 0.0}
    delete = json.dumps({"contractId": "C0", "deleted": True})
    assert _current(spark, [FULL, delete]) == {}
    assert _current(spark, [FULL, delete, lot(7)])["C0"]["lot_size_t"] == 7.0
    assert _current(spark, [FULL, '{"contractId": "C0", "lotSizeT": '])["C0"]["lot_size_t"] == 50.0
    assert _current(spark, [FULL, lot("n/a")])["C0"]["lot_size_t"] == 50.0
    assert _current(spark, [FULL, lot("75")])["C0"]["lot_size_t"] == 75.0
    assert _current(spark, [FULL, lot(True)])["C0"]["lot_size_t"] == 50.0
    assert _current(spark, [delete]) == {}
    assert _current(spark, [FULL, '{"contractId": "C0", "lotSizeT": 5, "note": 1, "note": 2, "lotSizeT": 8}'])["C0"]["lot_size_t"] == 8.0
    assert _current(spark, [json.dumps({"contractId": "C0", "commodity": None})])["C0"]["commodity"] == "None"


def test_reject_reasons_cover_every_record(spark):
    values = [None, "{bad", "[1]", json.dumps({"exchange": "VIS"}), json.dumps({"contractId": 5}),
              json.dumps({"contractId": "C0", "lotSizeT": None}), json.dumps({"contractId": "C0", "lotSizeT": "x", "deleted": 1}),
              FULL]
    df = _feed(spark, values)
    rejects = {r["offset"]: r["reason"] for r in C.change_rejects(df).collect()}
    assert rejects == {0: "null_value", 1: "bad_json", 2: "not_object", 3: "no_contract_id",
                       4: "no_contract_id", 5: "bad_lot_size"}
    kinds = {r["offset"]: r["kind"] for r in C.decode_changes(df).collect()}
    assert kinds == {6: "delete", 7: "upsert"}


def test_changes_cover_feed(spark, sf001):
    feed = read_contract_feed(spark, sf001)
    ok = {(r["partition"], r["offset"]) for r in C.decode_changes(feed).collect()}
    bad = {(r["partition"], r["offset"]) for r in C.change_rejects(feed).collect()}
    everything = {(r["partition"], r["offset"]) for r in feed.select("partition", "offset").distinct().collect()}
    assert ok.isdisjoint(bad) and ok | bad == everything


def test_cutoff_after_last_record_equals_current(spark, sf001):
    changes = C.decode_changes(read_contract_feed(spark, sf001))
    late = C.contracts_at(changes, F.lit("2100-01-01").cast("timestamp")).collect()
    assert sorted(map(tuple, late)) == sorted(map(tuple, C.current_contracts(changes).collect()))


def _arrival_ticks(data_dir):
    t = pq.read_table(f"{data_dir}/tick_feed.parquet", columns=["partition", "offset", "value", "timestamp"])
    recs = {}
    for p, o, v, ts in zip(*(t.column(c).to_pylist() for c in ("partition", "offset", "value", "timestamp"))):
        d = model.decode_tick(v)
        if d is not None:
            recs[(p, o)] = (ts, d)
    return sorted(((ts, p, o, d) for (p, o), (ts, d) in recs.items()), key=lambda x: (x[0], x[1], x[2]))


def test_feed_quality_daily_adds_up(spark, sf001):
    from ticksmith.plans import batch
    rows = batch.feed_quality_daily_job(spark, sf001).collect()
    assert all(r["records"] == r["valid_ticks"] + r["quarantined"] for r in rows)
    assert sum(r["valid_ticks"] for r in rows) == batch.decode_ticks_job(spark, sf001).count()
    assert sum(r["quarantined"] for r in rows) == batch.tick_quarantine_job(spark, sf001).count()
    assert sum(r["late_ticks"] for r in rows) == batch.late_ticks_job(spark, sf001).count()
    unknown = sum(r["ticks"] for r in batch.unknown_contracts_job(spark, sf001).collect())
    assert sum(r["unknown_contract_ticks"] for r in rows) == unknown
