"""Gaps, corrections, restatement, dictionary coverage and alert impact against plain passes over the feed."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import model
from ticksmith.plans import batch


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def arrivals(folder):
    """Valid ticks in arrival order, each with whether the bar stream drops it."""
    seen = {}
    for r in pq.read_table(f"{folder}/tick_feed.parquet").to_pylist():
        tick = model.decode_tick(r["value"])
        if tick is not None:
            seen[r["partition"], r["offset"]] = (r["timestamp"], r["partition"], r["offset"], tick)
    out, newest = [], None
    for ts, p, o, tick in sorted(seen.values(), key=lambda x: x[:3]):
        minute = tick["ts_ms"] // 60_000
        late = newest is not None and (minute + 1) * 60_000 <= newest - 30_000
        out.append({**tick, "partition": p, "offset": o, "minute": minute, "late": late})
        newest = tick["ts_ms"] if newest is None else max(newest, tick["ts_ms"])
    return out


def test_corrections_complete_the_published_bars(spark, folder, arrivals):
    every, published = Counter(), Counter()
    for t in arrivals:
        key = (t["contract_id"], t["session"], t["minute"] * 60_000)
        every[key] += 1
        published[key] += not t["late"]
    want = {k: (n, "changed" if published[k] else "new", n - published[k])
            for k, n in every.items() if published[k] < n}
    sent = []
    got = batch.bar_corrections_job(spark, folder, lambda messages, _: sent.append(messages.count())).collect()
    assert {(r.contract_id, r.session_f, r.win_start): (r.tick_cnt, r.status, r.late_ticks) for r in got} == want
    assert len(got) == len(want) == sent[0]


def test_gaps_are_the_untraded_minutes_of_trading_hours(spark, folder, arrivals):
    hours = defaultdict(set)
    for r in pq.read_table(f"{folder}/session_calendar.parquet").to_pylist():
        first, last = (math.ceil(r[c].timestamp() / 60) for c in ("opens_at", "closes_at"))
        hours[r["session"]] |= set(range(first, last))
    traded = defaultdict(set)
    for t in arrivals:
        traded[t["contract_id"]].add(t["minute"])
    want = set()
    for contract, minutes in traded.items():
        for session, open_minutes in hours.items():
            run = 0
            for m in sorted(open_minutes - minutes):
                run += 1
                if m + 1 not in open_minutes or m + 1 in minutes:
                    want.add((contract, session, (m + 1 - run) * 60_000, (m + 1) * 60_000, run))
                    run = 0
    got = [tuple(r) for r in batch.bar_gaps_job(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_restatement_adds_up_to_both_reports(spark, folder, arrivals):
    rows = batch.report_restatement_job(spark, folder).collect()
    report = {(r.exchange, r.session_f, r.day): r for r in batch.daily_report_job(spark, folder).collect()}
    for r in rows:
        assert r.streamed_t + r.late_t + r.dictionary_t == pytest.approx(r.restated_t, rel=1e-9, abs=1e-6)
        daily = report.pop((r.exchange, r.session_f, r.day), None)
        assert r.restated_minutes == (daily.minutes_cnt if daily else 0)
        assert r.restated_t == pytest.approx(daily.total_volume_t if daily else 0.0)
    assert not report
    in_time = {(t["contract_id"], t["session"], t["minute"]) for t in arrivals if not t["late"]}
    assert sum(r.streamed_minutes for r in rows) == len(in_time)


def test_quality_counts_every_bar_and_record(spark, folder):
    rows = batch.exchange_day_quality_job(spark, folder).collect()
    bars = batch.enriched_bars_asof_job(spark, folder)
    feed = pq.read_table(f"{folder}/contract_feed.parquet").to_pylist()
    assert len({(r.exchange, r.day) for r in rows}) == len(rows)
    assert sum(r.bars for r in rows) == bars.count()
    assert sum(r.quarantined_bars for r in rows) == bars.filter("NOT dict_ok").count()
    assert sum(r.records for r in rows) == len({(r["partition"], r["offset"]) for r in feed})
    assert sum(r.rejected_records for r in rows) == batch.contract_change_rejects_job(spark, folder).count()
    assert all((r.quarantined_share is None) == (r.bars == 0) for r in rows)


def test_impact_matches_a_search_through_all_ticks(spark, folder, arrivals):
    got = batch.flash_alert_impact_job(spark, folder).collect()
    assert len(got) == batch.flash_alerts_job(spark, folder).count()
    for r in got:
        ticks = [t for t in arrivals if t["contract_id"] == r.contract_id]
        before = [(t["ts_ms"], t["partition"], t["offset"], t["price"]) for t in ticks
                  if t["ts_ms"] < r.window_start_ms and not t["flash_crash"]]
        price = max(before)[3] if before else None
        low = min(t["price"] for t in ticks if r.window_start_ms <= t["ts_ms"] <= r.window_end_ms)
        back = [t["ts_ms"] for t in ticks
                if price is not None and t["ts_ms"] > r.window_end_ms and t["price"] >= price]
        assert (r.price_before, r.price_low) == (price, low)
        assert r.recovery_ms == (min(back) - r.window_end_ms if back else None)
        assert r.drop_share == (pytest.approx((price - low) / price) if price else None)
