import json
import random

import pytest
from pyspark.sql import functions as F

from ticksmith.functions import sketch as S
from ticksmith.operators.sketches import build_sketches, sketch_quantiles
from ticksmith.operators.stored_report import merge_sketches


def _frame(spark, groups):
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    return spark.createDataFrame(rows, "grp string, x double")


def _exact(xs, q):
    s = sorted(xs)
    return s[int(q * (len(s) - 1))]


def test_shards_merge_into_the_sketch_of_the_whole(spark):
    """Price moves of one day, dealt over six shards of unequal size, one of them all zeros."""
    rng = random.Random("shards")
    moves = [0.0] * 40 + [rng.expovariate(0.3) * rng.choice([1, 100]) for _ in range(900)]
    shards = {"still": moves[:40], **{f"s{i}": moves[40 + i * i * 30:40 + (i + 1) ** 2 * 30] for i in range(5)},
              "rest": moves[790:]}
    whole = build_sketches(_frame(spark, {"day": moves}), ["grp"], "x").first()
    parts = build_sketches(_frame(spark, shards), ["grp"], "x").withColumn("day", F.lit("d"))
    merged = merge_sketches(parts, ["day"]).first()
    assert (merged["zero_count"], merged["buckets"]) == (whole["zero_count"], whole["buckets"])
    assert merged["zero_count"] + sum(merged["buckets"].values()) == len(moves)


def test_sketch_json_keeps_buckets_and_median(spark):
    sk = build_sketches(_frame(spark, {"a": [250, 3, 0, 10, 3, 0.2]}), ["grp"], "x")
    text = sk.select(S.to_json_text(F.col("alpha"), F.col("zero_count"), F.col("buckets")).alias("j")).first()["j"]
    assert json.loads(text) == {"alpha": 0.01, "zero_count": 1,
                                "buckets": {"-80": 1, "55": 2, "116": 1, "277": 1}}
    back = spark.createDataFrame([(text,)], "j string").select(S.from_json_text(F.col("j")).alias("s"))
    row = back.select(S.quantile(F.col("s.zero_count"), F.col("s.buckets"), 0.5, F.col("s.alpha")).alias("m"),
                      "s.*").first()
    assert row["m"] == pytest.approx(2.974233, abs=1e-6)
    assert row["zero_count"] == 1 and row["buckets"] == {-80: 1, 55: 2, 116: 1, 277: 1}


def test_zeros_negative_and_empty(spark):
    sk = build_sketches(_frame(spark, {"z": [0.0] * 4 + [7.5, 9.0], "neg": [-1.0, -2.0, 3.0]}), ["grp"], "x")
    got = {r["grp"]: r for r in sketch_quantiles(sk, ["grp"], [0.5, 1.0]).collect()}
    zc = {r["grp"]: r["zero_count"] for r in sk.collect()}
    assert got["z"]["q_0.5"] == 0.0 and zc["z"] == 4
    assert got["neg"]["q_0.5"] == 0.0 and zc["neg"] == 2
    assert got["neg"]["q_1.0"] == pytest.approx(3.0, rel=0.01)
    empty = spark.createDataFrame([(0, {})], "zero_count bigint, buckets map<int,bigint>")
    assert empty.select(S.quantile(F.col("zero_count"), F.col("buckets"), 0.5).alias("m")).first()["m"] == 0.0


def test_mixed_alpha_refuses_to_merge(spark):
    df = spark.createDataFrame([("g", 0.01, 0, {1: 1}), ("g", 0.02, 0, {1: 1})],
                               "grp string, alpha double, zero_count bigint, buckets map<int,bigint>")
    with pytest.raises(Exception, match="different alpha"):
        merge_sketches(df, ["grp"]).collect()


def test_quantiles_within_alpha_of_order_statistic(spark):
    rng = random.Random(3)
    groups = {f"g{i}": [round(rng.lognormvariate(0, 2), 2) for _ in range(rng.randrange(1, 300))] for i in range(20)}
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    sk = build_sketches(_frame(spark, groups), ["grp"], "x")
    for r in sketch_quantiles(sk, ["grp"], qs).collect():
        xs = groups[r["grp"]]
        for q in qs:
            exact = _exact(xs, q)
            v = r[f"q_{q}"]
            assert (v == 0.0 and exact <= 0) or abs(v - exact) <= 0.01 * exact * (1 + 1e-9)
