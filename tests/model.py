"""Plain-Python models of the job rules, used as brute-force references.

They process one record or one sequence at a time, with no Spark, so a test
can compare a distributed result with a direct reading of the rules.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INT = re.compile(r"^\s*[+-]?\d+\s*$")
TICK_KEYS = ["contractId", "timestamp", "price", "spread", "volumeLots", "priceChangePct",
             "flashCrash", "limitUp", "limitDown", "session"]


def iso_millis(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".")[1:7].ljust(6, "0")
    zone = m.group(4) or "+00:00"
    if zone == "Z":
        zone = "+00:00"
    try:
        dt = datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{zone}")
    except ValueError:
        return None
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return int(micros / 1000) if micros < 0 else micros // 1000


def as_double(x):
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        v = float(x)
    elif isinstance(x, str) and NUM.match(x):
        v = float(x.strip())
    else:
        return None
    return v if math.isfinite(v) else None


def as_long(x):
    if isinstance(x, bool):
        return int(x)
    if isinstance(x, int):
        return x if -2**63 <= x < 2**63 else None
    if isinstance(x, float):
        return int(x) if math.isfinite(x) else None
    if isinstance(x, str) and INT.match(x):
        return int(x.strip())
    return None


def as_flag(x):
    return bool(x)


def as_label(x):
    if x is None:
        return "None"
    if isinstance(x, bool):
        return "True" if x else "False"
    if isinstance(x, str):
        return x
    return json.dumps(x)


def decode_tick(value):
    """The tick of one record value, or None."""
    if value is None:
        return None
    try:
        d = json.loads(value)
    except ValueError:
        return None
    if not isinstance(d, dict) or any(k not in d for k in TICK_KEYS):
        return None
    if not isinstance(d["contractId"], str):
        return None
    ts = iso_millis(d["timestamp"])
    vals = dict(contract_id=d["contractId"], ts_ms=ts, price=as_double(d["price"]),
                spread=as_double(d["spread"]), volume_lots=as_long(d["volumeLots"]),
                price_change_pct=as_double(d["priceChangePct"]),
                flash_crash=as_flag(d["flashCrash"]), limit_up=as_flag(d["limitUp"]),
                limit_down=as_flag(d["limitDown"]), session=as_label(d["session"]))
    if any(v is None for v in vals.values()):
        return None
    return vals


def flash_alerts(times, n=3, w=300_000, d=30_000):
    """The batch episode rule over one contract's flash times, already in
    ``(ts_ms, partition, offset)`` order.  Returns indexes of alerting rows."""
    out = []
    prev_c = prev_fired = None
    episode = 0
    alerted = set()
    for i, t in enumerate(times):
        rn = i + 1
        c = rn - sum(1 for x in times if x <= t - w)
        fired = sum(1 for x in times if x <= t - w - d)
        rearm = (i > 0 and fired > prev_fired and min(prev_c, rn - 1 - fired) < n)
        if rearm:
            episode += 1
        if c >= n and episode not in alerted:
            alerted.add(episode)
            out.append(i)
        prev_c, prev_fired = c, fired
    return out


def trailing_counts(times, w=300_000):
    return [i + 1 - sum(1 for x in times if x <= t - w) for i, t in enumerate(times)]
