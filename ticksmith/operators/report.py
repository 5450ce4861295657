"""The daily report per exchange, session phase and trading day.

Values per key ``(exchange, session, day)``:

* ``total_volume_t``: sum of ``sum_lots * lot_size_t`` (quarantined bars add 0);
* ``minutes_cnt``: bars (contract-minutes, not clock minutes);
* ``flash_minutes_cnt``: bars with a flash-crash tick; ``flash_share`` its
  ratio to ``minutes_cnt``;
* ``median_range`` and ``digest_state``: the sketch median of bar price ranges
  ``max_price - min_price`` and the sketch as JSON.

The report is computed in two aggregation levels: first per key and sketch
bucket (with Spark's map-side combine), then per key over at most one row per
non-empty bucket.  No step ever holds more than a key's bucket list, whatever
the number of bars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.functions import sketch as S
from ticksmith.operators.bars import with_bar_day
from ticksmith.session import materialize, ship_package

REPORT_COLUMNS = ["exchange", "session_f", "day", "total_volume_t", "minutes_cnt",
                  "flash_minutes_cnt", "flash_share", "median_range", "digest_state", "updated_at"]
KEY = ["exchange", "session", "day"]


def report_inputs(enriched: DataFrame, alpha: float = S.DEFAULT_ALPHA) -> DataFrame:
    """Per bar: the report key, tonnes, flash flag, range and sketch bucket."""
    rng = F.col("max_price") - F.col("min_price")
    return (with_bar_day(enriched)
            .select("exchange", "session", "day", "contract_id", "win_start", "win_end",
                    (F.col("sum_lots") * F.col("lot_size_t")).alias("tonnes"),
                    (F.col("flash_cnt") >= 1).alias("is_flash"),
                    rng.alias("range"),
                    S.bucket_index(rng, alpha).alias("bucket")))


def range_sketch_buckets(enriched: DataFrame, alpha: float = S.DEFAULT_ALPHA) -> DataFrame:
    """The sketch of bar price ranges per key: one row per non-empty bucket,
    plus a row with bucket NULL holding the zero count (present even at 0)."""
    per = materialize(report_inputs(enriched, alpha).groupBy(*KEY, "bucket").agg(F.count(F.lit(1)).alias("count")))
    zero_rows = (per.groupBy(*KEY)
                 .agg(F.sum(F.when(F.col("bucket").isNull(), F.col("count")).otherwise(0)).alias("count"))
                 .withColumn("bucket", F.lit(None).cast("int")))
    return (per.filter(F.col("bucket").isNotNull())
            .unionByName(zero_rows.select(*KEY, "bucket", "count")))


def _key_sketches(inputs: DataFrame) -> DataFrame:
    per_bucket = (inputs.groupBy(*KEY, "bucket")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("tonnes").alias("tonnes"),
                       F.count_if("is_flash").alias("flash")))
    return (per_bucket.groupBy(*KEY)
            .agg(F.sum("tonnes").alias("total_volume_t"),
                 F.sum("n").alias("minutes_cnt"),
                 F.sum("flash").alias("flash_minutes_cnt"),
                 F.sum(F.when(F.col("bucket").isNull(), F.col("n")).otherwise(0)).alias("zero_count"),
                 S.buckets_from_entries(F.filter(
                     F.collect_list(F.struct(F.col("bucket").alias("key"), F.col("n").alias("value"))),
                     lambda e: e["key"].isNotNull())).alias("buckets")))


def daily_report(enriched: DataFrame, alpha: float = S.DEFAULT_ALPHA) -> DataFrame:
    """One report row per ``(exchange, session, day)``; ``updated_at`` NULL."""
    k = _key_sketches(report_inputs(enriched, alpha))
    return k.select(
        "exchange", F.col("session").alias("session_f"), "day", "total_volume_t",
        "minutes_cnt", "flash_minutes_cnt",
        (F.col("flash_minutes_cnt") / F.col("minutes_cnt")).alias("flash_share"),
        S.quantile(F.col("zero_count"), F.col("buckets"), 0.5, alpha).alias("median_range"),
        S.to_json_text(F.lit(alpha), F.col("zero_count"), F.col("buckets")).alias("digest_state"),
        F.lit(None).cast("timestamp").alias("updated_at"))


def range_quantiles(enriched: DataFrame, qs=(0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0),
                    alpha: float = S.DEFAULT_ALPHA) -> DataFrame:
    """Several quantiles of bar price range from each daily sketch."""
    k = _key_sketches(report_inputs(enriched, alpha))
    q = F.explode(F.array(*[F.lit(float(x)) for x in qs])).alias("q")
    return (k.select(*KEY, "zero_count", "buckets", q)
            .select(*KEY, "q", S.quantile(F.col("zero_count"), F.col("buckets"), F.col("q"), alpha).alias("value")))


def exact_rank_value(values: DataFrame, keys: list[str], value_col: str, rank_col_fn) -> DataFrame:
    """The value at a 0-based rank of each group's sorted values, exactly.

    Works on distinct values with their counts (map-side combined), so a
    group's work is its number of distinct values, not its size.
    ``rank_col_fn(n)`` gives the wanted rank from the group size ``n``.
    """
    counts = values.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    wk = Window.partitionBy(*keys)
    cum = (counts.withColumn("_cum", F.sum("_c").over(w))
           .withColumn("_n", F.sum("_c").over(wk)))
    target = rank_col_fn(F.col("_n"))
    hit = cum.filter((F.col("_cum") > target) & ((F.col("_cum") - F.col("_c")) <= target))
    return hit.select(*keys, F.col("_n").alias("n"), F.col(value_col).alias("exact"))


def median_range_error(enriched: DataFrame, alpha: float = S.DEFAULT_ALPHA) -> DataFrame:
    """Sketch median versus the exact lower median of bar ranges, per key."""
    inputs = materialize(report_inputs(enriched, alpha))
    exact = exact_rank_value(inputs, KEY, "range", lambda n: F.floor((n - 1) / 2))
    sk = _key_sketches(inputs).select(
        *KEY, S.quantile(F.col("zero_count"), F.col("buckets"), 0.5, alpha).alias("sketch"))
    j = exact.join(sk, KEY)
    return j.select(*KEY, "n", "exact", "sketch",
                    F.when(F.col("exact") > 0, F.abs(F.col("sketch") - F.col("exact")) / F.col("exact"))
                    .alias("rel_err"))


# ---------------------------------------------------------------------------
# Running report

_SLICE_STATE_SCHEMA = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("win_end", T.LongType()),
    T.StructField("prior_keys", T.ArrayType(T.IntegerType())),
    T.StructField("prior_counts", T.ArrayType(T.LongType())),
])


def _prior_bucket_state(table: pa.Table) -> pa.Table:
    """For one report key: per window end, the bucket counts of all earlier
    window ends (a running sum over at most one row per minute and bucket)."""
    win_end_all = table.column("win_end").to_numpy(zero_copy_only=False)
    bucket_col = table.column("bucket")
    valid = ~np.asarray(bucket_col.is_null().to_numpy(zero_copy_only=False))
    bucket_all = bucket_col.fill_null(0).to_numpy(zero_copy_only=False)
    count_all = table.column("n").to_numpy(zero_copy_only=False)
    order = np.lexsort((bucket_all, win_end_all))
    win_end, bucket, count, ok = win_end_all[order], bucket_all[order], count_all[order], valid[order]
    starts = np.flatnonzero(np.r_[True, win_end[1:] != win_end[:-1]])
    ends = np.r_[starts[1:], len(win_end)]
    running: dict[int, int] = {}
    keys: list[int] = []
    out_keys, out_counts = [], []
    for lo, hi in zip(starts.tolist(), ends.tolist()):
        out_keys.append(keys)
        out_counts.append([running[k] for k in keys])
        added = False
        for b, c, v in zip(bucket[lo:hi].tolist(), count[lo:hi].tolist(), ok[lo:hi].tolist()):
            if v:
                if b not in running:
                    running[b] = 0
                    added = True
                running[b] += c
        if added:
            keys = sorted(running)
    m = len(starts)
    return pa.table({
        "exchange": pa.array([table.column("exchange")[0].as_py()] * m, pa.string()),
        "session": pa.array([table.column("session")[0].as_py()] * m, pa.string()),
        "day": pa.array([table.column("day")[0].as_py()] * m, pa.date32()),
        "win_end": pa.array(win_end[starts], pa.int64()),
        "prior_keys": pa.array(out_keys, pa.list_(pa.int32())),
        "prior_counts": pa.array(out_counts, pa.list_(pa.int64()))})


_RUNNING_SCHEMA = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("contract_id", T.StringType()),
    T.StructField("win_start", T.LongType()),
    T.StructField("total_volume_t", T.DoubleType()),
    T.StructField("minutes_cnt", T.LongType()),
    T.StructField("flash_minutes_cnt", T.LongType()),
    T.StructField("zero_count", T.LongType()),
    T.StructField("buckets", T.MapType(T.IntegerType(), T.LongType())),
])


def _running_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bars in order, each with the report values so far.

    A row without a contract opens a minute of a key with what came before it.
    """
    tonnes, bars, flash, zeros, counts = 0.0, 0, 0, 0, {}
    for whole in batches:
        # Each row put out carries a whole sketch, so few are held at a time.
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            kept, scalars, offsets, keys, values = [], [], [0], [], []
            columns = [batch.column(c).to_pylist() for c in (
                "contract_id", "tonnes", "bars", "flash", "bucket", "prior_keys", "prior_counts")]
            for i, (contract, t, n, f, bucket, prior_keys, prior_counts) in enumerate(zip(*columns)):
                if contract is None:
                    tonnes, bars, flash, counts = t, n, f, dict(zip(prior_keys, prior_counts))
                    zeros = bars - sum(prior_counts)
                    continue
                tonnes, bars, flash = tonnes + t, bars + n, flash + f
                if bucket is None:
                    zeros += 1
                else:
                    counts[bucket] = counts.get(bucket, 0) + 1
                kept.append(i)
                scalars.append((tonnes, bars, flash, zeros))
                keys.extend(counts.keys())
                values.extend(counts.values())
                offsets.append(len(keys))
            if kept:
                same = batch.select(["exchange", "session", "day", "contract_id", "win_start"]).take(pa.array(kept))
                kinds = [pa.float64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, *[pa.array(c, k) for c, k in zip(zip(*scalars), kinds)],
                     pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys, pa.int32()),
                                             pa.array(values, pa.int64()))],
                    names=_RUNNING_SCHEMA.names)


def running_report(enriched: DataFrame, alpha: float = S.DEFAULT_ALPHA) -> DataFrame:
    """After each bar, the report over it and all earlier bars of its key,
    bars ordered by ``(win_end, contract_id)``.

    Decomposed so no task holds a whole key's bars: sums and bucket counts per
    minute give the values before each minute of a key (at most 1,440 a day),
    and one pass over each minute's bars adds them one by one.
    """
    inputs = materialize(report_inputs(enriched, alpha))
    minute = KEY + ["win_end"]
    per_minute = inputs.groupBy(*minute).agg(
        F.sum("tonnes").alias("tonnes"), F.count(F.lit(1)).alias("bars"), F.count_if("is_flash").alias("flash"))
    before = Window.partitionBy(*KEY).orderBy("win_end").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_minute.select(*minute, *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).cast(per_minute.schema[c].dataType).alias(c)
        for c in ("tonnes", "bars", "flash")])
    ship_package(enriched.sparkSession)
    state = (inputs.groupBy(*minute, "bucket").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*KEY).applyInArrow(_prior_bucket_state, _SLICE_STATE_SCHEMA))
    bars = inputs.select(*minute, "contract_id", "win_start", "tonnes", F.lit(1).cast("bigint").alias("bars"),
                         F.col("is_flash").cast("bigint").alias("flash"), "bucket")
    running = (bars.unionByName(prior.join(state, minute), allowMissingColumns=True)
               .repartition(*minute).sortWithinPartitions(*minute, F.col("contract_id").asc_nulls_first())
               .mapInArrow(_running_rows, _RUNNING_SCHEMA))
    return running.select(
        *KEY, "contract_id", "win_start", "total_volume_t", "minutes_cnt", "flash_minutes_cnt",
        (F.col("flash_minutes_cnt") / F.col("minutes_cnt")).alias("flash_share"),
        S.quantile(F.col("zero_count"), F.col("buckets"), 0.5, alpha).alias("median_range"),
        S.to_json_text(F.lit(alpha), F.col("zero_count"), F.col("buckets")).alias("digest_state"))
