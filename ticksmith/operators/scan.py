"""Order-dependent values computed without a single-task global sort.

``prior_max`` gives each row the largest value among the rows strictly before
it in an order.  The order is cut into slices (a coarse key that never
decreases along the order, such as the broker second): a window inside each
slice handles rows of the same slice, running maxima over one row per slice
and one row per block of slices carry the earlier ones.  Only the block table
(an hour of broker seconds per row) is ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.session import materialize


def prior_max(df: DataFrame, value_col: str, order_cols: list[str], slice_col: Column,
              out_col: str, partition_cols: list[str] | None = None,
              slices_per_block: int = 3600) -> DataFrame:
    """Adds ``out_col``: max of ``value_col`` over earlier rows in
    ``(partition_cols, order_cols)`` order; NULL for the first row.

    Three levels keep every window small: rows within a slice, slices within
    a block of ``slices_per_block`` consecutive slices, and blocks (one row
    each, so an hour of broker seconds is one row at the top level).
    """
    parts = partition_cols or []
    # Read by the per-slice maxima and by the within-slice window.
    sliced = materialize(df).withColumn("_slice", slice_col)
    per_slice = (sliced.groupBy(*parts, "_slice").agg(F.max(value_col).alias("_smax"))
                 .withColumn("_block", F.floor(F.col("_slice") / F.lit(slices_per_block)).cast("bigint")))
    per_block = per_slice.groupBy(*parts, "_block").agg(F.max("_smax").alias("_bmax"))
    w_blocks = Window.partitionBy(*parts).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_before = per_block.select(*parts, "_block", F.max("_bmax").over(w_blocks).alias("_bbefore"))
    w_slices = Window.partitionBy(*parts, "_block").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (per_slice.withColumn("_sbefore", F.max("_smax").over(w_slices))
              .join(block_before, parts + ["_block"])
              .select(*parts, "_slice", F.greatest(F.col("_bbefore"), F.col("_sbefore")).alias("_before")))
    w_in = Window.partitionBy(*parts, "_slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.withColumn("_within", F.max(value_col).over(w_in))
    return (within.join(before, parts + ["_slice"])
            .withColumn(out_col, F.greatest(F.col("_before"), F.col("_within")))
            .drop("_slice", "_before", "_within"))


def broker_second(ts_col: str = "timestamp") -> Column:
    """Slice key for arrival order ``(timestamp, partition, offset)``."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(1_000_000)).cast("bigint")


def offset_slices(df: DataFrame, rows_per_slice: int = 4096) -> DataFrame:
    """Adds ``_oslice``: offset ranges per topic partition holding about
    ``rows_per_slice`` records each (from each partition's offset span and
    record count), a slice key for offset order within a partition."""
    df = materialize(df)
    stats = (df.groupBy("partition")
             .agg(F.min("offset").alias("_omin"), F.max("offset").alias("_omax"),
                  F.count(F.lit(1)).alias("_on")))
    span = (F.col("_omax") - F.col("_omin") + 1).cast("double")
    width = F.greatest(F.lit(1),
                       F.ceil(span * F.lit(rows_per_slice) / F.col("_on")).cast("bigint"))
    stats = stats.select("partition", "_omin", width.alias("_ow"))
    return (df.join(stats, "partition")
            .withColumn("_oslice", F.floor((F.col("offset") - F.col("_omin")) / F.col("_ow")).cast("bigint"))
            .drop("_omin", "_ow"))
