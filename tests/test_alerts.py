import random
import re

import pytest
from pyspark.sql import functions as F

from ticksmith.operators import alerts as AL
from tests import model

TICK_SCHEMA = ("partition int, offset bigint, contract_id string, ts_ms bigint, flash_crash boolean, "
               "limit_up boolean, limit_down boolean, price double, price_change_pct double")


def _ticks(spark, seqs):
    rows = []
    off = 0
    for cid, times in seqs.items():
        for t in times:
            rows.append((0, off, cid, int(t), True, False, False, 1.0, 0.0))
            off += 1
    return spark.createDataFrame(rows, TICK_SCHEMA)


def _expected(seqs, n=3, w=300_000, d=30_000):
    """Alerts by the brute-force rule, as (contract, start, end)."""
    out = set()
    for cid, times in seqs.items():
        order = sorted(range(len(times)), key=lambda i: (times[i], i))
        ts = [times[i] for i in order]
        for i in model.flash_alerts(ts, n, w, d):
            out.add((cid, ts[i - n + 1], ts[i]))
    return out


# Flash times in seconds for one contract, and the alerts as (start, end).
TABLE = [
    ([0, 60, 120], [(0, 120)]),
    ([0, 60, 300], []),
    ([0, 60, 299.999], [(0, 299.999)]),
    ([5, 5, 5], [(5, 5)]),
    ([0, 60, 120, 180, 240], [(0, 120)]),
    ([0, 60, 120, 1000, 1010, 1020], [(0, 120), (1000, 1020)]),
    ([0, 60, 120, 310], [(0, 120)]),
    ([0, 60, 120, 340], [(0, 120), (60, 340)]),
]


@pytest.mark.parametrize("secs,alerts", TABLE)
def test_episode_table(spark, secs, alerts):
    times = [int(round(s * 1000)) for s in secs]
    got = {(r["window_start_ms"], r["window_end_ms"])
           for r in AL.flash_alerts(_ticks(spark, {"C0": times})).collect()}
    assert got == {(int(round(a * 1000)), int(round(b * 1000))) for a, b in alerts}


@pytest.mark.parametrize("chunk_ms", [660_000, 700_000, 3_600_000])
def test_chunked_rule_matches_brute_force(spark, chunk_ms):
    rng = random.Random(11)
    seqs = {}
    for c in range(12):
        t = rng.randrange(0, 400_000)
        times = []
        for _ in range(rng.randrange(5, 60)):
            t += rng.choice([0, 1_000, 30_000, 60_000, 120_000, 250_000, 299_999, 300_000, 330_000, 900_000])
            times.append(t)
        seqs[f"C{c}"] = times
    df = _ticks(spark, seqs)
    for d_ms in (0, 30_000, 90_000):
        got = {(r["contract_id"], r["window_start_ms"], r["window_end_ms"])
               for r in AL.flash_alerts(df, d_ms=d_ms, chunk_ms=max(chunk_ms, 2 * (300_000 + d_ms))).collect()}
        assert got == _expected(seqs, d=d_ms), d_ms
    nd = {(r["contract_id"], r["window_start_ms"], r["window_end_ms"])
          for r in AL.flash_alerts_no_delay(df, chunk_ms=chunk_ms).collect()}
    assert nd == _expected(seqs, d=0)
    tc = {(r["contract_id"], r["ts_ms"], r["trailing_cnt"]) for r in
          AL.flash_trailing_count(df, chunk_ms=chunk_ms).collect()}
    want = set()
    for cid, times in seqs.items():
        ts = sorted(times)
        for t, c in zip(ts, model.trailing_counts(ts)):
            want.add((cid, t, c))
    assert {(a, b) for a, b, _ in tc} == {(a, b) for a, b, _ in want}
    assert max(c for _, _, c in tc) == max(c for _, _, c in want)


def test_threshold_sweep_applies_the_rule_of_each_pair(spark):
    rng = random.Random(23)
    seqs = {f"C{c}": sorted(rng.randrange(0, 9_000_000) // 1000 * 1000 for _ in range(80)) for c in range(6)}
    got = {(r["threshold"], r["window_min"]): r for r in AL.flash_threshold_sweep(_ticks(spark, seqs)).collect()}
    assert len(got) == 25
    for (n, minutes), row in got.items():
        want = _expected(seqs, n=n, w=minutes * 60_000)
        assert (row["alerts"], row["contracts"]) == (len(want), len({w[0] for w in want})), (n, minutes)
        assert row["max_day_alerts"] == len(want)
    none = AL.flash_threshold_sweep(_ticks(spark, seqs).filter("false")).collect()
    assert len(none) == 25 and all(r["alerts"] == 0 for r in none)


def test_only_flagged_ticks_reach_the_shuffle(spark, sf001, capsys):
    from ticksmith.plans import batch
    batch.limit_alerts_job(spark, sf001).explain()
    plan = capsys.readouterr().out
    below_shuffle = plan[plan.index("hashpartitioning(partition"):]
    assert re.search(r"Filter .*limit_up.* OR limit_down", below_shuffle)


def test_arrival_order_late_tick_completes_pattern():
    import pandas as pd
    # Arrival order 100 s, 200 s, then a late 50 s tick: the late tick completes the pattern.
    pdf = pd.DataFrame({"partition": [0, 0, 0], "offset": [1, 2, 3], "contract_id": ["C0"] * 3,
                        "ts_ms": [100_000, 200_000, 50_000], "g_ms": [None, 100_000, 200_000]})
    alerts, _ = AL.detect_in_arrival_order(pdf)
    assert [(a[3], a[4]) for a in alerts] == [(50_000, 200_000)]
    pdf2 = pdf.assign(ts_ms=[400_000, 410_000, 50_000], g_ms=[None, 400_000, 410_000])
    alerts2, _ = AL.detect_in_arrival_order(pdf2)
    assert alerts2 == []


def test_limit_alerts_prefer_up(spark):
    rows = [(0, 1, "C0", 1705312800250, False, True, True, 10.0, 2.5),
            (0, 2, "C0", 1705312801000, False, False, True, 9.0, -2.5),
            (0, 3, "C0", 1705312802000, False, False, False, 9.0, 0.0)]
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    got = {r["offset"]: r for r in AL.limit_alerts(df).collect()}
    assert set(got) == {1, 2}
    assert got[1]["alert_type"] == "LIMIT_UP"
    assert got[1]["event_time"] == "2024-01-15T10:00:00.250000+00:00"
    assert got[2]["event_time"] == "2024-01-15T10:00:01+00:00"


def _arrival(data_dir):
    import pyarrow.parquet as pq
    t = pq.read_table(f"{data_dir}/tick_feed.parquet", columns=["partition", "offset", "value", "timestamp"])
    recs = {}
    for p, o, v, ts in zip(*(t.column(c).to_pylist() for c in ("partition", "offset", "value", "timestamp"))):
        d = model.decode_tick(v)
        if d is not None:
            recs[(p, o)] = (ts, d)
    return sorted(((ts, p, o, d) for (p, o), (ts, d) in recs.items()), key=lambda x: (x[0], x[1], x[2]))


def test_flash_alerts_on_feed_match_brute_force(spark, sf001):
    from collections import defaultdict

    from ticksmith.operators.decode import decode_ticks
    from ticksmith.sources import read_tick_feed
    per = defaultdict(list)
    for ts, p, o, d in _arrival(sf001):
        if d["flash_crash"]:
            per[d["contract_id"]].append((d["ts_ms"], p, o))
    want = set()
    for cid, rows in per.items():
        rows.sort()
        times = [r[0] for r in rows]
        for i in model.flash_alerts(times):
            want.add((rows[i][1], rows[i][2], cid, times[i - 2], times[i]))
    ticks = decode_ticks(read_tick_feed(spark, sf001))
    got = {(r["partition"], r["offset"], r["contract_id"], r["window_start_ms"], r["window_end_ms"])
           for r in AL.flash_alerts(ticks).collect()}
    assert got == want


@pytest.mark.parametrize("slice_hours", [None, 6])
def test_arrival_order_alerts_on_feed_match_sequential_run(spark, sf001, slice_hours):
    import pandas as pd

    from ticksmith.operators.decode import decode_ticks
    from ticksmith.sources import read_tick_feed
    rows, g = [], None
    for ts, p, o, d in _arrival(sf001):
        if d["flash_crash"]:
            rows.append((p, o, d["contract_id"], d["ts_ms"], g))
        g = d["ts_ms"] if g is None else max(g, d["ts_ms"])
    pdf = pd.DataFrame(rows, columns=["partition", "offset", "contract_id", "ts_ms", "g_ms"])
    want = set()
    for _, grp in pdf.groupby("contract_id", sort=False):
        alerts, _ = AL.detect_in_arrival_order(grp.reset_index(drop=True))
        want |= {tuple(a) for a in alerts}
    ticks = decode_ticks(read_tick_feed(spark, sf001), keep_broker_time=True)
    got = {tuple(r) for r in AL.flash_alerts_arrival_order(ticks, slice_hours=slice_hours).collect()}
    assert got == want and got
