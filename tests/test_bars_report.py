import json
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticksmith.operators import bars as B
from ticksmith.operators import report as R
from ticksmith.operators.decode import decode_ticks
from ticksmith.operators.enrich import enrich_bars
from ticksmith.sources import read_tick_feed
from tests import model

TICKS = ("partition int, offset bigint, contract_id string, ts_ms bigint, price double, spread double, "
         "volume_lots bigint, flash_crash boolean, session string")


def _ticks(spark, rows):
    return spark.createDataFrame(rows, TICKS).withColumn("ts", F.timestamp_millis("ts_ms"))


T0 = 1705312800000  # 2024-01-15 10:00:00 UTC


def test_first_bar_and_boundary(spark):
    df = _ticks(spark, [(0, 1, "C0", T0, 100.0, 0.25, 2, False, "OPEN"),
                        (0, 2, "C0", T0 + 59_999, 103.0, 0.75, 3, True, "OPEN"),
                        (0, 3, "C0", T0 + 60_000, 101.0, 0.5, 1, False, "OPEN")])
    bars = {r["win_start"]: r for r in B.minute_bars(df).collect()}
    first = bars[T0]
    assert (first["min_price"], first["max_price"], first["sum_lots"], first["avg_spread"],
            first["tick_cnt"], first["flash_cnt"], first["win_end"]) == (100.0, 103.0, 5, 0.5, 2, 1, T0 + 60_000)
    assert bars[T0 + 60_000]["tick_cnt"] == 1


def test_report_of_two_bars_and_running_median(spark):
    df = _ticks(spark, [(0, 1, "C0", T0, 100.0, 0.25, 2, False, "OPEN"),
                        (0, 2, "C0", T0 + 59_999, 103.0, 0.75, 3, True, "OPEN"),
                        (0, 3, "C0", T0 + 60_000, 101.0, 0.5, 1, False, "OPEN")])
    dictionary = spark.createDataFrame([("C0", "wheat", "VIS", "PLN", 50.0)],
                                       "contract_id string, commodity string, exchange string, currency string, lot_size_t double")
    enriched = enrich_bars(B.minute_bars(df), dictionary)
    rep = R.daily_report(enriched).first()
    assert rep["total_volume_t"] == 300.0 and rep["minutes_cnt"] == 2 and rep["flash_minutes_cnt"] == 1
    assert rep["flash_share"] == 0.5 and rep["median_range"] == 0.0
    assert json.loads(rep["digest_state"]) == {"alpha": 0.01, "zero_count": 1, "buckets": {"55": 1}}
    running = sorted(R.running_report(enriched).collect(), key=lambda r: r["minutes_cnt"])
    assert running[0]["median_range"] == pytest.approx(2.974233, abs=1e-6)
    assert running[1]["digest_state"] == rep["digest_state"]


@pytest.mark.parametrize("win_end,day", [
    ("2024-01-15 22:59:00", date(2024, 1, 15)), ("2024-01-15 23:00:00", date(2024, 1, 16)),
    ("2024-03-31 21:59:00", date(2024, 3, 31)), ("2024-03-31 22:00:00", date(2024, 4, 1)),
    ("2024-10-27 22:59:00", date(2024, 10, 27)), ("2024-10-27 23:00:00", date(2024, 10, 28))])
def test_trading_day(spark, win_end, day):
    df = spark.createDataFrame([(win_end,)], "t string").select(
        F.lit("C0").alias("contract_id"), F.lit("OPEN").alias("session"),
        (F.unix_millis(F.to_timestamp("t")) - 60_000).alias("win_start"),
        F.unix_millis(F.to_timestamp("t")).alias("win_end"))
    assert B.bar_trading_day(df).first()["day"] == day


def _model_ticks(data_dir):
    table = pq.read_table(f"{data_dir}/tick_feed.parquet", columns=["partition", "offset", "value"])
    seen = {}
    for p, o, v in zip(*(table.column(c).to_pylist() for c in ("partition", "offset", "value"))):
        t = model.decode_tick(v)
        if t is not None:
            seen[(p, o)] = t
    return seen


def test_minute_bars_match_brute_force(spark, sf001):
    acc = defaultdict(lambda: [float("inf"), float("-inf"), 0, 0.0, 0, 0])
    for t in _model_ticks(sf001).values():
        k = (t["contract_id"], t["session"], t["ts_ms"] - t["ts_ms"] % 60_000)
        a = acc[k]
        a[0] = min(a[0], t["price"]); a[1] = max(a[1], t["price"]); a[2] += t["volume_lots"]
        a[3] += t["spread"]; a[4] += 1; a[5] += int(t["flash_crash"])
    got = {(r["contract_id"], r["session"], r["win_start"]): r
           for r in B.minute_bars(decode_ticks(read_tick_feed(spark, sf001))).collect()}
    assert set(got) == set(acc)
    for k, a in acc.items():
        g = got[k]
        assert (g["min_price"], g["max_price"], g["sum_lots"], g["tick_cnt"], g["flash_cnt"]) == (a[0], a[1], a[2], a[4], a[5])
        assert g["avg_spread"] == pytest.approx(a[3] / a[4], rel=1e-9, abs=1e-12)


def test_running_report_laws(spark, sf001):
    from ticksmith.plans import batch
    enriched = batch.enriched_bars_job(spark, sf001)
    daily = {(r["exchange"], r["session_f"], r["day"]): r for r in R.daily_report(enriched).collect()}
    last = {}
    counts = defaultdict(list)
    for r in R.running_report(enriched).collect():
        k = (r["exchange"], r["session"], r["day"])
        counts[k].append(r["minutes_cnt"])
        if k not in last or r["minutes_cnt"] > last[k]["minutes_cnt"]:
            last[k] = r
    assert set(last) == set(daily)
    for k, r in last.items():
        d = daily[k]
        assert sorted(counts[k]) == list(range(1, d["minutes_cnt"] + 1))
        assert r["total_volume_t"] == pytest.approx(d["total_volume_t"], rel=1e-9)
        assert r["median_range"] == pytest.approx(d["median_range"], rel=1e-12)
        assert json.loads(r["digest_state"]) == json.loads(d["digest_state"])


def test_median_error_law(spark, sf001):
    from ticksmith.plans import batch
    for r in batch.median_range_error_job(spark, sf001).collect():
        if r["exact"] <= 0:
            assert r["sketch"] == 0 and r["rel_err"] is None
        else:
            assert r["rel_err"] <= 0.01 + 1e-9
