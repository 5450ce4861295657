from collections import defaultdict

import pytest

from ticksmith.operators import bars as B
from ticksmith.plans import batch


def test_hourly_bars_equal_hour_windows(spark, sf001):
    hourly = {(r["contract_id"], r["session"], r["hour_start"]): r for r in batch.hourly_bars_job(spark, sf001).collect()}
    direct = B.minute_bars(batch.decode_ticks_job(spark, sf001), length_ms=3_600_000).collect()
    assert len(hourly) == len(direct)
    for r in direct:
        h = hourly[(r["contract_id"], r["session"], r["win_start"])]
        assert (h["min_price"], h["max_price"], h["sum_lots"], h["tick_cnt"], h["flash_cnt"]) == \
               (r["min_price"], r["max_price"], r["sum_lots"], r["tick_cnt"], r["flash_cnt"])
        assert h["avg_spread"] == pytest.approx(r["avg_spread"], rel=1e-9, abs=1e-12)


def test_range_sketch_counts_add_up_and_median_matches(spark, sf001):
    daily = {(r["exchange"], r["session_f"], r["day"]): r for r in batch.daily_report_job(spark, sf001).collect()}
    totals = defaultdict(int)
    zero_rows = set()
    for r in batch.range_sketch_buckets_job(spark, sf001).collect():
        k = (r["exchange"], r["session"], r["day"])
        totals[k] += r["count"]
        if r["bucket"] is None:
            zero_rows.add(k)
    assert set(totals) == set(daily) == zero_rows
    assert all(totals[k] == daily[k]["minutes_cnt"] for k in daily)
    for r in batch.range_quantiles_job(spark, sf001).collect():
        if r["q"] == 0.5:
            assert r["value"] == daily[(r["exchange"], r["session"], r["day"])]["median_range"]


def test_stored_sketches_round_trip_and_table_is_clean(spark, sf001):
    rows = batch.sketch_json_roundtrip_job(spark, sf001).collect()
    assert rows and all(r["same"] for r in rows)
    assert batch.report_table_check_job(spark, sf001).count() == 0


def test_versions_chain_and_split_minutes(spark, sf001):
    versions = defaultdict(list)
    for r in batch.contract_versions_job(spark, sf001).collect():
        versions[r["contract_id"]].append(r)
    for rows in versions.values():
        rows.sort(key=lambda r: r["version"])
        assert [r["version"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["valid_to"] == b["valid_from"] for a, b in zip(rows, rows[1:]))
        assert rows[-1]["valid_to"] is None
    bars = defaultdict(list)
    for r in batch.minute_bars_job(spark, sf001).collect():
        bars[(r["contract_id"], r["win_start"])].append(r)
    split = {(r["contract_id"], r["win_start"]): r for r in batch.session_split_minutes_job(spark, sf001).collect()}
    assert set(split) == {k for k, v in bars.items() if len(v) >= 2}
    for k, r in split.items():
        assert r["sessions"] == sorted(b["session"] for b in bars[k])
        assert r["ticks"] == sum(b["tick_cnt"] for b in bars[k])
