"""The running report against a plain pass, with thousands of contracts in one minute."""

import json
import random
from collections import Counter

import pytest

from ticksmith.operators.report import daily_report, running_report

BAR = ("contract_id string, session string, win_start bigint, win_end bigint, min_price double, max_price double, "
       "sum_lots bigint, avg_spread double, tick_cnt bigint, flash_cnt bigint, exchange string, lot_size_t double")


def test_crowded_minute_runs_bar_by_bar(spark):
    rng = random.Random(5)
    noon = 1_711_454_400_000
    bars = [(f"C{c:05d}", "MAIN", noon + m * 60_000, noon + (m + 1) * 60_000, 10.0, 10.0 + rng.choice([0, 0.5, 2, 9]),
             rng.randrange(50), 0.1, 3, rng.randrange(2), "HANSA", 5.0)
            for m, contracts in enumerate([40, 3000, 7]) for c in range(contracts)]
    frame = spark.createDataFrame(rng.sample(bars, len(bars)), BAR)
    got = sorted(running_report(frame).collect(), key=lambda r: r.minutes_cnt)
    assert [r.minutes_cnt for r in got] == list(range(1, len(bars) + 1))
    tonnes, flash, ranges = 0.0, 0, Counter()
    for row, bar in zip(got, bars):
        tonnes, flash = tonnes + bar[6] * 5.0, flash + bar[9]
        ranges[bar[5] - bar[4]] += 1
        sketch = json.loads(row.digest_state)
        assert (row.contract_id, row.win_start) == (bar[0], bar[2])
        assert row.total_volume_t == pytest.approx(tonnes) and row.flash_minutes_cnt == flash
        assert sketch["zero_count"] == ranges[0.0]
        assert sorted(sketch["buckets"].values()) == sorted(n for r, n in ranges.items() if r)
    last, day = got[-1], daily_report(frame).first()
    assert json.loads(last.digest_state) == json.loads(day.digest_state)
    assert last.median_range == day.median_range
