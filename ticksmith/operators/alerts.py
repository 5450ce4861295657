"""Price-limit alerts and flash-crash pattern alerts.

Limit alerts are stateless: one per valid tick with a limit flag, never
deduplicated; ``LIMIT_UP`` wins when both flags are set.

Pattern alerts look at a contract's flash ticks ordered by
``(ts_ms, partition, offset)`` with threshold ``N``, window ``W`` and re-arm
delay ``D``.  For the row at time ``t``: ``c`` counts the rows up to it with
``ts > t - W``; ``fired`` counts rows with ``ts <= t - W - D``; the detector
re-arms at a row where ``fired`` grew since the previous row and
``min(previous c, rows before it newer than t - W - D) < N``; an alert is the
first row with ``c >= N`` after each re-arm (and from the start).

Everything but the alert latch depends only on the last ``2 (W + D)`` of a
contract's flash ticks.  So each contract's timeline is cut into chunks
(default one hour) that are processed independently, each with a copy of the
ticks of the preceding ``2 (W + D)`` as context.  A contract with a third of
all flash ticks is then spread over as many tasks as it has busy hours.  The
latch is carried across chunks by a scan over one summary row per chunk.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from ticksmith.functions.timefmt import alert_time_text, trading_day_of_millis
from ticksmith.session import materialize, ship_package

FLASH_N = 3
FLASH_W_MS = 300_000
REARM_DELAY_MS = 30_000
CHUNK_MS = 3_600_000

ALERT_COLUMNS = ["partition", "offset", "contract_id", "window_start_ms", "window_end_ms", "flash_count"]


def at_limit() -> Column:
    """Whether a tick carries a price-limit flag."""
    return F.col("limit_up") | F.col("limit_down")


def limit_alerts(ticks: DataFrame) -> DataFrame:
    return (ticks.filter(at_limit())
            .select("partition", "offset",
                    F.when(F.col("limit_up"), "LIMIT_UP").otherwise("LIMIT_DOWN").alias("alert_type"),
                    "contract_id", "ts_ms", alert_time_text(F.col("ts_ms")).alias("event_time"),
                    "price", "price_change_pct"))


def limit_alert_counts(alerts: DataFrame) -> DataFrame:
    return (alerts.withColumn("day", trading_day_of_millis(F.col("ts_ms")))
            .groupBy("contract_id", "day", "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.min("price_change_pct").alias("min_change_pct"),
                 F.max("price_change_pct").alias("max_change_pct")))


def flash_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(F.col("flash_crash")).select("partition", "offset", "contract_id", "ts_ms")


def _chunked(flash: DataFrame, lookback_ms: int, chunk_ms: int) -> DataFrame:
    if chunk_ms < lookback_ms:
        raise ValueError("chunk_ms must be at least the lookback")
    chunk = F.floor(F.col("ts_ms") / F.lit(chunk_ms)).cast("bigint")
    home = flash.withColumn("chunk", chunk).withColumn("home", F.lit(True))
    context = (home.filter(F.col("ts_ms") >= (F.col("chunk") + 1) * F.lit(chunk_ms) - F.lit(lookback_ms))
               .withColumn("chunk", F.col("chunk") + 1).withColumn("home", F.lit(False)))
    return home.unionByName(context)


def _in_chunk() -> WindowSpec:
    return Window.partitionBy("contract_id", "chunk").orderBy("ts_ms", "partition", "offset")


def _local_terms(flash: DataFrame, w_ms: int, d_ms: int, chunk_ms: int) -> DataFrame:
    """Per flash tick and chunk: ``c``, whether ``fired`` grew, and the smaller of the two
    counts that decide a re-arm (0 for a contract's first tick, which finds the detector armed)."""
    b_ms = w_ms + d_ms
    rows = _chunked(flash, 2 * b_ms, chunk_ms)
    chunk = Window.partitionBy("contract_id", "chunk").orderBy("ts_ms")
    w_le_w = chunk.rangeBetween(Window.unboundedPreceding, -w_ms)
    w_le_b = chunk.rangeBetween(Window.unboundedPreceding, -b_ms)
    t = (rows.withColumn("lrn", F.row_number().over(_in_chunk()))
         .withColumn("c", F.col("lrn") - F.count(F.lit(1)).over(w_le_w))
         .withColumn("n_le_b", F.count(F.lit(1)).over(w_le_b)))
    prev_ts = F.lag("ts_ms").over(_in_chunk())
    fired_grew = ((prev_ts <= F.col("ts_ms") - F.lit(b_ms))
                  | (F.col("n_le_b") > F.lag("n_le_b").over(_in_chunk())))
    return (t.withColumn("fired_grew", F.coalesce(fired_grew, F.lit(True)))
            .withColumn("thinnest", F.least(F.lag("c").over(_in_chunk()), F.col("lrn") - 1 - F.col("n_le_b"))))


def flash_trailing_count(ticks: DataFrame, w_ms: int = FLASH_W_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """For each flash tick, the contract's flash ticks in ``(t - W, t]`` at or
    before it in ``(ts_ms, partition, offset)`` order."""
    t = _local_terms(materialize(flash_ticks(ticks)), w_ms, 0, chunk_ms)
    return t.filter("home").select("partition", "offset", "contract_id", "ts_ms",
                                   F.col("c").cast("bigint").alias("trailing_cnt"))


def flash_alerts_no_delay(ticks: DataFrame, n: int = FLASH_N, w_ms: int = FLASH_W_MS,
                          chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Immediate re-arming: an alert at every flash tick whose trailing count
    is exactly ``n``."""
    t = (_local_terms(materialize(flash_ticks(ticks)), w_ms, 0, chunk_ms)
         .withColumn("window_start_ms", F.lag("ts_ms", n - 1).over(_in_chunk())))
    return (t.filter(F.col("home") & (F.col("c") == n))
            .select("partition", "offset", "contract_id", "window_start_ms",
                    F.col("ts_ms").alias("window_end_ms"), F.lit(n).cast("bigint").alias("flash_count")))


def _episodes(flash: DataFrame, thresholds: list[int], w_ms: int, d_ms: int, chunk_ms: int) -> DataFrame:
    """Per contract, threshold and chunk, the stretches between re-arms with the first
    tick that reaches the threshold in each (``hit``, NULL if none does).

    Stretch 0 continues the last one of the contract's earlier chunks."""
    t = _local_terms(flash, w_ms, d_ms, chunk_ms)
    for n in thresholds:
        t = t.withColumn(f"_start_{n}", F.lag("ts_ms", n - 1).over(_in_chunk()))
    per_threshold = F.inline(F.array(*[F.struct(
        F.lit(n).alias("threshold"), F.col(f"_start_{n}").alias("window_start_ms"),
        (F.col("fired_grew") & (F.col("thinnest") < n)).alias("rearm"))
        for n in thresholds]))
    t = t.filter("home").select("partition", "offset", "contract_id", "chunk", "ts_ms", "c", per_threshold)
    upto = (Window.partitionBy("contract_id", "chunk", "threshold").orderBy("ts_ms", "partition", "offset")
            .rowsBetween(Window.unboundedPreceding, 0))
    hit = F.when(F.col("c") >= F.col("threshold"), F.struct("ts_ms", "partition", "offset", "window_start_ms"))
    return (t.withColumn("stretch", F.count_if("rearm").over(upto))
            .groupBy("contract_id", "chunk", "threshold", "stretch").agg(F.min(hit).alias("hit"))
            .withColumn("w_ms", F.lit(w_ms)))


def _first_hits(episodes: DataFrame) -> DataFrame:
    """One alert per episode: the hits of all stretches, but for a continued one only if
    the episode had no hit in an earlier chunk.

    Over one row per chunk, a running count of chunks with a re-arm names the episode that is
    open at the end of each, and a running maximum finds the last open one with a hit."""
    episodes = materialize(episodes)
    rule = ["contract_id", "w_ms", "threshold"]
    chunks = (episodes.groupBy(*rule, "chunk")
              .agg((F.max("stretch") > 0).cast("int").alias("rearmed"),
                   F.max_by(F.col("hit").isNotNull(), "stretch").alias("open_hit")))
    order = Window.partitionBy(*rule).orderBy("chunk")
    chunks = chunks.withColumn("open", F.sum("rearmed").over(order))
    last_hit = F.max(F.when(F.col("open_hit"), F.col("open"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    latch = chunks.select(*rule, "chunk",
                          F.coalesce(last_hit < F.col("open") - F.col("rearmed"), F.lit(True)).alias("armed"))
    return (episodes.filter(F.col("hit").isNotNull()).join(latch, rule + ["chunk"])
            .filter((F.col("stretch") > 0) | F.col("armed"))
            .select(*rule, "hit.partition", "hit.offset", "hit.window_start_ms",
                    F.col("hit.ts_ms").alias("window_end_ms")))


def flash_alerts(ticks: DataFrame, n: int = FLASH_N, w_ms: int = FLASH_W_MS,
                 d_ms: int = REARM_DELAY_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """One alert per episode of at least ``n`` flash ticks within ``w_ms``."""
    return (_first_hits(_episodes(materialize(flash_ticks(ticks)), [n], w_ms, d_ms, chunk_ms))
            .select("partition", "offset", "contract_id", "window_start_ms", "window_end_ms",
                    F.col("threshold").cast("bigint").alias("flash_count")))


def flash_threshold_sweep(ticks: DataFrame, thresholds: tuple[int, ...] = (2, 3, 4, 5, 8),
                          windows_min: tuple[int, ...] = (1, 2, 5, 10, 15),
                          d_ms: int = REARM_DELAY_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """How many alerts each pair of threshold and window length would have raised, for
    how many contracts, and on the busiest Warsaw day; a pair without alerts counts 0."""
    flash = materialize(flash_ticks(ticks))
    runs = [_episodes(flash, list(thresholds), m * 60_000, d_ms, chunk_ms) for m in windows_min]
    alerts = materialize(_first_hits(reduce(DataFrame.unionByName, runs))
                         .withColumn("window_min", (F.col("w_ms") / 60_000).cast("int"))
                         .withColumn("day", trading_day_of_millis(F.col("window_end_ms"))))
    pair = ["threshold", "window_min"]
    days = (alerts.groupBy(*pair, "day").count().groupBy(*pair)
            .agg(F.sum("count").alias("alerts"), F.max("count").alias("max_day_alerts")))
    contracts = alerts.groupBy(*pair).agg(F.count_distinct("contract_id").alias("contracts"))
    pairs = flash.sparkSession.createDataFrame([(n, m) for n in thresholds for m in windows_min],
                                               "threshold int, window_min int")
    return (pairs.join(days, pair, "left").join(contracts, pair, "left").fillna(0)
            .select(*pair, "alerts", "contracts", "max_day_alerts"))


def flash_alert_summary(alerts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per contract and Warsaw day with alerts: episodes, first and last
    alert end, and the contract's flash ticks that day."""
    per = (alerts.withColumn("day", trading_day_of_millis(F.col("window_end_ms")))
           .groupBy("contract_id", "day")
           .agg(F.count(F.lit(1)).alias("alerts"),
                F.timestamp_millis(F.min("window_end_ms")).alias("first_end"),
                F.timestamp_millis(F.max("window_end_ms")).alias("last_end")))
    flashes = (flash_ticks(ticks).withColumn("day", trading_day_of_millis(F.col("ts_ms")))
               .groupBy("contract_id", "day").agg(F.count(F.lit(1)).alias("flash_ticks")))
    return per.join(flashes, ["contract_id", "day"], "left").select(
        "contract_id", "day", "alerts", "first_end", "last_end",
        F.coalesce(F.col("flash_ticks"), F.lit(0)).cast("bigint").alias("flash_ticks"))


# ---------------------------------------------------------------------------
# Arrival-order detector

_ARRIVAL_SCHEMA = T.StructType([T.StructField(c, t) for c, t in (
    ("partition", T.IntegerType()), ("offset", T.LongType()), ("contract_id", T.StringType()),
    ("window_start_ms", T.LongType()), ("window_end_ms", T.LongType()), ("flash_count", T.LongType()))])


def detect_in_arrival_order(pdf: pd.DataFrame, n: int = FLASH_N, w_ms: int = FLASH_W_MS,
                            d_ms: int = REARM_DELAY_MS, lateness_ms: int = 30_000,
                            state: dict | None = None) -> tuple[list[tuple], dict]:
    """Run the stateful detector over one contract's flash ticks in arrival
    order.  ``pdf`` holds ``partition, offset, contract_id, ts_ms, g_ms``
    sorted by arrival, ``g_ms`` being the greatest event time of any valid
    tick that arrived earlier.  Returns the alerts and the final state
    (``live``, ``pending``, ``armed``) so a stream can continue from it."""
    st = state or {"live": [], "pending": [], "armed": True}
    live, pending, armed = list(st["live"]), sorted(st["pending"]), bool(st["armed"])
    out = []
    for p, o, cid, t, g in zip(pdf["partition"], pdf["offset"], pdf["contract_id"], pdf["ts_ms"], pdf["g_ms"]):
        t = int(t)
        newest = max([t] + live)
        clock = newest - d_ms
        if g is not None and g == g:
            clock = max(clock, int(g) - lateness_ms)
        while pending and pending[0] <= clock:
            d = pending.pop(0)
            live = [x for x in live if x > d - w_ms]
            if len(live) < n:
                armed = True
        live.append(t)
        pending.append(t + w_ms)
        pending.sort()
        live = [x for x in live if x > newest - w_ms]
        if len(live) >= n and armed:
            out.append((int(p), int(o), cid, min(live), newest, len(live)))
            armed = False
    return out, {"live": live, "pending": pending, "armed": armed}


DETECTOR_SCHEMA = T.StructType([
    T.StructField("contract_id", T.StringType()),
    T.StructField("live", T.ArrayType(T.LongType())),
    T.StructField("pending", T.ArrayType(T.LongType())),
    T.StructField("armed", T.BooleanType()),
])
STEP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("kind", T.StringType()), ("partition", T.IntegerType()), ("offset", T.LongType()),
    ("contract_id", T.StringType()), ("window_start_ms", T.LongType()), ("window_end_ms", T.LongType()),
    ("flash_count", T.LongType()), ("live", T.ArrayType(T.LongType())),
    ("pending", T.ArrayType(T.LongType())), ("armed", T.BooleanType()))])


def expire_state(state: dict, horizon_ms: int | None, n: int = FLASH_N, w_ms: int = FLASH_W_MS) -> dict:
    """Apply deadlines at or before ``horizon_ms`` now.

    The next tick of any contract applies every deadline up to at least the
    current clock minus the lateness, in ascending order, before anything
    else; applying those early gives the same state and lets finished
    episodes leave the state table.
    """
    if horizon_ms is None:
        return state
    live, pending, armed = list(state["live"]), sorted(state["pending"]), state["armed"]
    while pending and pending[0] <= horizon_ms:
        d = pending.pop(0)
        live = [x for x in live if x > d - w_ms]
        if len(live) < n:
            armed = True
    return {"live": live, "pending": pending, "armed": armed}


def detector_step(ticks: pd.DataFrame, state: pd.DataFrame, horizon_ms: int | None = None) -> pd.DataFrame:
    """One contract and one slice of arrivals: continue the detector from its
    stored state; returns alert rows and the state row to carry."""
    init = None
    if len(state):
        s = state.iloc[0]
        init = {"live": [int(x) for x in s["live"]], "pending": [int(x) for x in s["pending"]],
                "armed": bool(s["armed"])}
    cid = ticks["contract_id"].iloc[0] if len(ticks) else state["contract_id"].iloc[0]
    if len(ticks):
        ticks = ticks.sort_values(["timestamp", "partition", "offset"])
        alerts, final = detect_in_arrival_order(ticks, state=init)
    else:
        alerts, final = [], init
    if final:
        final = expire_state(final, horizon_ms)
    rows = [("alert", p, o, c, s, e, k, None, None, None) for p, o, c, s, e, k in alerts]
    if final and (final["live"] or final["pending"] or not final["armed"]):
        rows.append(("state", None, None, cid, None, None, None, final["live"], final["pending"],
                     final["armed"]))
    return pd.DataFrame(rows, columns=[f.name for f in STEP_SCHEMA.fields])


def detect_slice(flash: DataFrame, state: DataFrame, horizon_ms: int | None = None) -> DataFrame:
    """Run the detector over one slice of arrivals for every contract at once:
    the slice's flash ticks co-grouped by contract with the carried state."""
    def step(t: pd.DataFrame, s: pd.DataFrame) -> pd.DataFrame:
        return detector_step(t, s, horizon_ms)

    ship_package(flash.sparkSession)
    return flash.groupBy("contract_id").cogroup(state.groupBy("contract_id")).applyInPandas(step, STEP_SCHEMA)


def with_prior_event_max(ticks: DataFrame) -> DataFrame:
    """Adds ``g_ms``: the greatest ``ts_ms`` of valid ticks (any contract) that
    arrived before the tick, arrival being ``(timestamp, partition, offset)``."""
    from ticksmith.operators.scan import broker_second, prior_max
    return prior_max(ticks, "ts_ms", ["timestamp", "partition", "offset"], broker_second(), "g_ms")


def flash_alerts_arrival_order(ticks_with_broker_time: DataFrame, slice_hours: int | None = None,
                               max_group_rows: int = 2_000_000) -> DataFrame:
    """Pattern alerts as the stateful detector sees ticks in arrival order,
    so a late tick can still complete a pattern.

    Arrivals are cut into slices of broker time and run one slice after
    another, each slice for all contracts in parallel, with the detector
    state carried in a small table; no task holds more than one slice of one
    contract's flash ticks, however busy the contract.  Unless
    ``slice_hours`` is given, slices are as long as possible while the
    busiest contract-hour times the slice length stays under
    ``max_group_rows``.
    """
    g = with_prior_event_max(ticks_with_broker_time.select(
        "partition", "offset", "contract_id", "ts_ms", "flash_crash", "timestamp"))
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)).cast("bigint")
    flash = materialize(g.filter("flash_crash").select(
        "partition", "offset", "contract_id", "ts_ms", "g_ms", "timestamp", hour.alias("_hour")))
    if slice_hours is None:
        busiest = flash.groupBy("contract_id", "_hour").count().agg(F.max("count")).first()[0] or 1
        slice_hours = max(1, max_group_rows // busiest)
    flash = flash.withColumn("_slice", F.floor(F.col("_hour") / F.lit(slice_hours)).cast("bigint")).drop("_hour")
    spark = flash.sparkSession
    slices = sorted(r[0] for r in flash.select("_slice").distinct().collect())
    state = spark.createDataFrame([], DETECTOR_SCHEMA)
    alerts = []
    for sl in slices:
        part = flash.filter(F.col("_slice") == sl).drop("_slice")
        steps = materialize(detect_slice(part, state))
        alerts.append(steps.filter(F.col("kind") == "alert").select(*ALERT_COLUMNS))
        state = steps.filter(F.col("kind") == "state").select(*[f.name for f in DETECTOR_SCHEMA.fields])
    if not alerts:
        return spark.createDataFrame([], _ARRIVAL_SCHEMA)
    out = alerts[0]
    for a in alerts[1:]:
        out = out.unionByName(a)
    return out


def alert_payloads(limit: DataFrame, pattern: DataFrame) -> DataFrame:
    """One feed of both kinds, each payload with exactly its type's five keys."""
    lim = limit.select(
        "partition", "offset", "alert_type", "contract_id",
        F.to_json(F.struct(F.col("alert_type").alias("alertType"), F.col("contract_id").alias("contractId"),
                           F.col("event_time").alias("eventTime"), F.col("price"),
                           F.col("price_change_pct").alias("priceChangePct"))).alias("payload"))
    pat = pattern.select(
        "partition", "offset", F.lit("FLASH_CRASH_PATTERN").alias("alert_type"), "contract_id",
        F.to_json(F.struct(F.lit("FLASH_CRASH_PATTERN").alias("alertType"),
                           F.col("contract_id").alias("contractId"),
                           alert_time_text(F.col("window_start_ms")).alias("windowStart"),
                           alert_time_text(F.col("window_end_ms")).alias("windowEnd"),
                           F.col("flash_count").alias("flashCount"))).alias("payload"))
    return lim.unionByName(pat)
