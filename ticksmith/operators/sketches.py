"""Mergeable log-scale sketches as grouped aggregations.

``build_sketches`` summarises a value column per group into
``alpha, zero_count, buckets, n``; ``merge_sketches`` (in
``stored_report``) adds sketches of equal accuracy.  Both combine map-side,
so a group costs one row per distinct bucket however many values it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions import sketch as S


def build_sketches(values: DataFrame, keys: list[str], value_col: str,
                   alpha: float = S.DEFAULT_ALPHA) -> DataFrame:
    per_bucket = (values.withColumn("_b", S.bucket_index(F.col(value_col), alpha))
                  .groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c")))
    return (per_bucket.groupBy(*keys)
            .agg(F.sum("_c").alias("n"),
                 F.sum(F.when(F.col("_b").isNull(), F.col("_c")).otherwise(0)).alias("zero_count"),
                 S.buckets_from_entries(F.filter(
                     F.collect_list(F.struct(F.col("_b").alias("key"), F.col("_c").alias("value"))),
                     lambda e: e["key"].isNotNull())).alias("buckets"))
            .withColumn("alpha", F.lit(alpha)))


def sketch_quantiles(sketches: DataFrame, keys: list[str], qs: list[float]) -> DataFrame:
    """One column ``q_<q>`` per requested quantile."""
    return sketches.select(*keys, *[
        S.quantile(F.col("zero_count"), F.col("buckets"), q, F.col("alpha")).alias(f"q_{q}") for q in qs])
