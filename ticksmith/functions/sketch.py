"""Log-scale quantile sketch (DDSketch style; Masson, Rim and Lee, PVLDB 2019).

A sketch with accuracy ``alpha`` keeps a count per bucket index and a separate
``zero_count``.  With ``gamma = (1 + alpha) / (1 - alpha)``:

* ``x <= 0`` adds to ``zero_count``; ``x > 0`` adds to bucket
  ``ceil(ln x / ln gamma)``;
* bucket ``i`` stands for the value ``2 gamma^i / (gamma + 1)``, within
  ``alpha`` relative of everything it holds;
* quantile ``q`` over ``n`` counted values: 0.0 when ``n = 0`` or
  ``q (n - 1) < zero_count``; otherwise the value of the first bucket, in
  ascending index order, whose cumulative count (zeros included) exceeds
  ``q (n - 1)``;
* sketches of equal ``alpha`` merge by adding counts.

In a DataFrame a sketch is ``alpha double``, ``zero_count bigint`` and
``buckets map<int,bigint>`` built from entries sorted by index; as text it is
the JSON object ``{"alpha", "zero_count", "buckets": {"index": count}}``.
Sketches are built with ordinary grouped counts, so Spark combines them
map-side and no group ever gathers more than one entry per bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ALPHA = 0.01

BUCKETS_TYPE = T.MapType(T.IntegerType(), T.LongType())
ENTRY_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.IntegerType()),
                                       T.StructField("value", T.LongType())]))
# JSON text as stored: bucket keys are integer text.
STORED_JSON_SCHEMA = "struct<alpha:double, zero_count:bigint, buckets:map<string,bigint>>"


def gamma_of(alpha: float) -> float:
    return (1 + alpha) / (1 - alpha)


def bucket_index(x: Column, alpha: float = DEFAULT_ALPHA) -> Column:
    """Bucket of a value; NULL for values that count as zeros (``x <= 0``)."""
    return F.when(x > 0, F.ceil(F.log(x) / F.lit(math.log(gamma_of(alpha))))).cast("int")


def bucket_value(index: Column, alpha: float = DEFAULT_ALPHA) -> Column:
    """Representative value of a bucket index."""
    g = gamma_of(alpha)
    return F.lit(2.0) * F.pow(F.lit(g), index) / F.lit(g + 1)


def bucket_value_of_alpha(index: Column, alpha: Column) -> Column:
    """As ``bucket_value`` with ``alpha`` taken from a column."""
    g = (F.lit(1.0) + alpha) / (F.lit(1.0) - alpha)
    return F.lit(2.0) * F.pow(g, index) / (g + F.lit(1.0))


def sorted_entries(buckets: Column) -> Column:
    """Map entries sorted by bucket index, as ``array<struct<key,value>>``."""
    return F.array_sort(F.map_entries(buckets))


def total_count(zero_count: Column, buckets: Column) -> Column:
    return zero_count + F.aggregate(F.map_values(buckets), F.lit(0).cast("bigint"), lambda a, v: a + v)


def quantile(zero_count: Column, buckets: Column, q: float | Column,
             alpha: float | Column = DEFAULT_ALPHA) -> Column:
    """Quantile ``q`` in ``[0, 1]`` of a sketch, by the rule in the module doc."""
    q_col = q if isinstance(q, Column) else F.lit(float(q))
    entries = sorted_entries(buckets)
    n = total_count(zero_count, buckets)
    rank = q_col * (n - F.lit(1))
    start = F.struct(zero_count.cast("bigint").alias("cum"), F.lit(None).cast("int").alias("idx"))
    found = F.aggregate(
        entries, start,
        lambda acc, e: F.struct(
            (acc["cum"] + e["value"]).alias("cum"),
            F.when(acc["idx"].isNull() & ((acc["cum"] + e["value"]) > rank), e["key"])
             .otherwise(acc["idx"]).alias("idx")),
    )["idx"]
    # A rank past the total (only possible for q > 1) falls back to the top bucket.
    idx = F.coalesce(found, F.element_at(entries, -1)["key"])
    value = bucket_value_of_alpha(idx, alpha) if isinstance(alpha, Column) else bucket_value(idx, alpha)
    return (F.when((n == 0) | (rank < zero_count), F.lit(0.0))
            .otherwise(value))


def to_json_text(alpha: Column, zero_count: Column, buckets: Column) -> Column:
    """Canonical sketch JSON: buckets in ascending index order."""
    ordered = F.map_from_entries(sorted_entries(buckets))
    return F.to_json(F.struct(alpha.cast("double").alias("alpha"),
                              zero_count.cast("bigint").alias("zero_count"),
                              ordered.alias("buckets")))


def from_json_text(text: Column) -> Column:
    """Sketch JSON to ``struct<alpha, zero_count, buckets map<int,bigint>>``.

    Bucket keys come back from text to integers; a key that is not integer
    text becomes NULL, which ``is_well_formed`` reports.
    """
    parsed = F.from_json(text, STORED_JSON_SCHEMA)
    return F.struct(
        parsed["alpha"].alias("alpha"),
        parsed["zero_count"].alias("zero_count"),
        F.transform_keys(parsed["buckets"], lambda k, v: k.try_cast("int")).alias("buckets"),
    )


def buckets_from_entries(entries: Column) -> Column:
    """``map<int,bigint>`` from an array of ``struct<key,value>`` entries."""
    return F.map_from_entries(F.array_sort(entries))
